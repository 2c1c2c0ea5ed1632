"""Tests for usage tables built from Spark event logs. The synthetic logs contain only the fields that are read."""

import json

import pytest

from farehouse.commands import export_usage
from farehouse.functions.times import EPOCH, MILLISECOND
from farehouse.plans.usage.credits import query_cost_attribution
from farehouse.sources.inputs import read_input
from tests.support import assert_same_rows, parse_timestamp

SQL_EVENT_PREFIX = "org.apache.spark.sql.execution.ui.SparkListenerSQLExecution"


def to_epoch_ms(time_of_day):
    return (parse_timestamp(f"2024-11-03 {time_of_day}") - EPOCH) // MILLISECOND


def make_event(event_type, time_of_day=None, **fields):
    timestamp_field = {"Timestamp": to_epoch_ms(time_of_day)} if time_of_day else {}
    return {
        "Event": f"SparkListener{event_type}",
        **timestamp_field,
        **{name.replace("_", " "): fields[name] for name in fields},
    }


def execution(execution_id, description, time_of_day, root=None):
    ids = {
        "executionId": execution_id,
        "rootExecutionId": execution_id if root is None else root,
    }
    return {
        "Event": f"{SQL_EVENT_PREFIX}Start",
        "description": description,
        "time": to_epoch_ms(time_of_day),
        **ids,
    }


def job(root, *stage_ids):
    return make_event(
        "JobStart",
        Stage_IDs=stage_ids,
        Properties={"spark.sql.execution.root.id": str(root)},
    )


def make_task_end_event(stage_id, bytes_read):
    return make_event(
        "TaskEnd",
        Stage_ID=stage_id,
        Task_Metrics={"Input Metrics": {"Bytes Read": bytes_read}},
    )


LOGS = {
    "eventlog_v2_app-1/events_1_app-1": [
        make_event("ApplicationStart", "00:30", App_Name="nightly", User="etl"),
        make_event(
            "ExecutorAdded", "00:30", Executor_ID="1", Executor_Info={"Total Cores": 4}
        ),
        make_event(
            "ExecutorAdded", "00:45", Executor_ID="2", Executor_Info={"Total Cores": 2}
        ),
        execution(0, "build facts", "00:40"),
        execution(1, "a step of it", "00:41", root=0),
        *[job(0, 0), make_task_end_event(0, 100), make_task_end_event(0, 20)],
    ],
    "eventlog_v2_app-1/events_2_app-1": [
        {
            "Event": f"{SQL_EVENT_PREFIX}End",
            "executionId": 0,
            "time": to_epoch_ms("00:50"),
        },
        execution(2, "still running", "01:10"),
        *[job(2, 0, 1), make_task_end_event(1, 7)],
        make_event("ExecutorRemoved", "01:15", Executor_ID="2"),
        make_event("ApplicationEnd", "01:30"),
    ],
    "app-2.inprogress": [
        make_event("ApplicationStart", "05:00", App_Name="adhoc", User="bi"),
        execution(0, "peek", "05:00"),
    ],
}


@pytest.fixture(scope="module")
def usage(spark, tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("cluster")
    for name, events in LOGS.items():
        (base_dir / "logs" / name).parent.mkdir(parents=True, exist_ok=True)
        (base_dir / "logs" / name).write_text("\n".join(map(json.dumps, events)))
    export_usage(spark, base_dir / "logs", base_dir / "usage", account_id=9)
    return base_dir / "usage"


def test_query_history_has_one_row_per_root_execution_with_bytes_read(spark, usage):
    history_df = read_input(spark, usage, "query_history")
    expected = [
        (
            9,
            "build facts",
            "nightly",
            "etl",
            parse_timestamp("2024-11-03 00:40"),
            600_000,
            120,
        ),
        (
            9,
            "still running",
            "nightly",
            "etl",
            parse_timestamp("2024-11-03 01:10"),
            None,
            7,
        ),
        (9, "peek", "adhoc", "bi", parse_timestamp("2024-11-03 05:00"), None, 0),
    ]
    assert_same_rows(history_df.drop("query_id"), expected)
    assert history_df.select("query_id").distinct().count() == 3


def test_core_hours_are_metered_and_charged(spark, usage):
    expected_metering = [
        (9, "nightly", parse_timestamp("2024-11-03 00:00"), 2.5),
        (9, "nightly", parse_timestamp("2024-11-03 01:00"), 2.5),
    ]
    assert_same_rows(read_input(spark, usage, "warehouse_metering"), expected_metering)
    expected_charges = [
        (9, "nightly", "etl", False, 2.5),
        (9, "nightly", None, True, 2.5),
    ]
    assert_same_rows(query_cost_attribution(spark, usage), expected_charges)

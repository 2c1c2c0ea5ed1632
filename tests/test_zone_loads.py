"""Tests for loading zone lookups from CSV. All files are synthetic, and some lines are intentionally malformed."""

import csv
import io
import random

import pytest

from farehouse.plans.ingest.zones import load_zone_csv, load_zones_by_header
from farehouse.sources.csv_lines import read_lines
from tests.support import query_duckdb, assert_same_rows, write_inputs

HEADER = '"LocationID","Borough","Zone","service_zone"'
GOOD_LINES = {
    '1,"Aldermoor","Quay, Upper","N/A"': (1, "Aldermoor", "Quay, Upper", "N/A"),
    ' 2 ,  Corvenna , " The ""Spindle"" " ,Outer Ring  ': (
        2,
        "Corvenna",
        ' The "Spindle" ',
        "Outer Ring",
    ),
    ',,"",': (None, None, "", None),
    r'"-9223372036854775808",Ørvik,back\slash,5" gauge': (
        -(2**63),
        "Ørvik",
        "back\\slash",
        '5" gauge',
    ),
}
BAD_LINES = [
    "",
    HEADER,
    "3,a,b",
    "3,a,b,c,d",
    '3,a,b,"open',
    "z3,a,b,c",
    "3.0,a,b,c",
    "9223372036854775808,a,b,c",
]


def write_files(data_dir, **files):
    rows = [
        (file_name, line_no, line)
        for file_name, lines in files.items()
        for line_no, line in enumerate(lines, 1)
    ]
    return write_inputs(
        data_dir, zone_csv_lines=[row for row in rows if row[2] is not None]
    )


def as_line(fields):
    buffer = io.StringIO()
    csv.writer(buffer, quoting=csv.QUOTE_NONNUMERIC, lineterminator="").writerow(fields)
    return buffer.getvalue()


def test_both_loaders_keep_valid_lines_and_count_skipped_lines(
    spark, tmp_path, warehouse
):
    data_dir = write_files(
        tmp_path, zones=[HEADER, *GOOD_LINES, *BAD_LINES, *GOOD_LINES]
    )
    for load in (load_zone_csv, load_zones_by_header):
        loaded_df = load(spark, data_dir, warehouse_dir=warehouse.root)
        assert_same_rows(
            loaded_df, [("zones", *row) for row in GOOD_LINES.values()] * 2
        )
        assert warehouse.table("marts.dim_zone").version().metrics == {
            "loaded_lines": 8,
            "skipped_lines": 8,
        }


def test_loaders_map_columns_by_position_or_header_name(spark, tmp_path):
    data_dir = write_files(
        tmp_path,
        reordered=[" ZONE ,locationid,Service_Zone,borough", "7,8,ring,Aldermoor"],
        narrow=["note,LocationID", "x,9", "9,a,b,c"],
        headless=[None, "1,a,b,c"],
    )
    by_position = [
        ("reordered", 7, "8", "ring", "Aldermoor"),
        ("narrow", 9, *"abc"),
        ("headless", 1, *"abc"),
    ]
    by_name = [
        ("reordered", 8, "Aldermoor", "7", "ring"),
        ("narrow", 9, None, None, None),
    ]
    assert_same_rows(load_zone_csv(spark, data_dir), by_position)
    assert_same_rows(load_zones_by_header(spark, data_dir), by_name)


@pytest.mark.parametrize("lines", [[], [HEADER]])
@pytest.mark.parametrize("load", [load_zone_csv, load_zones_by_header])
def test_file_without_data_rows_produces_empty_dimension(spark, tmp_path, load, lines):
    assert load(spark, write_files(tmp_path, zones=lines)).isEmpty()


def test_python_csv_writer_output_round_trips(spark, tmp_path):
    rng = random.Random(5)
    field_values = [
        "".join(rng.choices('a,"" \\é😀\t', k=rng.randrange(7))) for _ in range(900)
    ]
    rows = [(zone_id, *rng.choices(field_values, k=3)) for zone_id in range(300)] + [
        (0, '",' * 20_000, "", "")
    ]
    data_dir = write_files(tmp_path, zones=[HEADER, *map(as_line, rows)])
    assert_same_rows(load_zone_csv(spark, data_dir).drop("file_name"), rows)


def test_draft_zone_lists_match_python_csv_reader(spark, small):
    expected = []
    for file_name, line in query_duckdb(
        small, "SELECT file_name, line_text FROM zone_csv_lines WHERE line_no > 1"
    ):
        fields = [field.strip() or None for field in next(csv.reader([line]))]
        if (
            line.count('"') % 2 == 0
            and len(fields) == 4
            and (fields[0] or "0").isdigit()
        ):
            expected.append((file_name, fields[0] and int(fields[0]), *fields[1:]))
    loaded_df = load_zone_csv(spark, small)
    assert_same_rows(
        loaded_df.selectExpr(
            "file_name", "zone_id", *map("trim({})".format, loaded_df.columns[2:])
        ),
        expected,
    )


def test_read_lines_numbers_lines_per_file(spark, tmp_path):
    (tmp_path / "windows.csv").write_bytes("\ufeffid\r\n\r\né\r\n".encode())
    (tmp_path / "unfinished.csv").write_text("id\n1")
    windows_lines = [
        ("windows.csv", 1, "id"),
        ("windows.csv", 2, ""),
        ("windows.csv", 3, "é"),
    ]
    assert_same_rows(
        read_lines(spark, tmp_path),
        [*windows_lines, ("unfinished.csv", 1, "id"), ("unfinished.csv", 2, "1")],
    )

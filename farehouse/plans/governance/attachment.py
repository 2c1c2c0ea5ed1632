"""Policies attached to a stored table and enforced whenever a role reads it by name."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if, lit

from farehouse.functions.text import sql_string_literal
from farehouse.operators.joins import union_all
from farehouse.operators.policies import ROLE, Policies
from farehouse.plans.governance.access import (
    ENTITLEMENT_TABLE,
    LICENSE,
    PRIVILEGED_ROLES,
    SECURE_TABLE,
    load_active_policies,
)
from farehouse.plans.model.dimensions import join_zones
from farehouse.sources.inputs import INPUT_TO_TABLE, read_input
from farehouse.sources.literals import create_literal_df
from farehouse.sources.schemas import STRING, build_schema
from farehouse.sources.warehouse import Guard, Warehouse

MASK_POLICY, ROW_POLICY = POLICIES = "mask", "rows"


def set_policies(
    warehouse: Warehouse, table_name: str, policies: Sequence[str]
) -> None:
    """Set which ``POLICIES`` are attached to a table. The setting persists across sessions and changes no data."""
    if unknown := set(policies) - set(POLICIES):
        raise ValueError(f"The policies are {POLICIES}, not {unknown}")
    warehouse.write_note(table_name, "policies", list(policies))


def role_guard(warehouse: Warehouse, role: str) -> Guard:
    """Return a guard that applies each table's policies for ``role``.

    A table with a license column and no policy setting, such as a clone or history table, defaults to both policies.
    """

    def apply_policies(name: str, query: str, columns: Sequence[str]) -> str:
        attached_policies = warehouse.read_note(
            name, "policies", POLICIES if LICENSE in columns else ()
        )
        if not attached_policies:
            return query
        row_access = (
            load_active_policies(warehouse.spark, warehouse.root).row_access
            if ROW_POLICY in attached_policies
            else None
        )
        masked_cols = [LICENSE] if MASK_POLICY in attached_policies else []
        return Policies(PRIVILEGED_ROLES, masked_cols, row_access).query_as(
            query, columns, role
        )

    return apply_policies


def attach_table_policies(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse_dir: str | None = None,
    roles: Sequence[str] = (*PRIVILEGED_ROLES, "ANALYST", "AUDITOR", "PUBLIC"),
    revoked_role: str = "ANALYST",
    sought_license: str = "DL-9999999",
) -> DataFrame:
    """Attach the masking and row access policies in turn, revoke a role's grants, and report visibility per stage and role.

    This demonstration overwrites the stored trips, zones and entitlements with the inputs. All metrics come from
    reading ``marts.trips_secure`` by name. ``license_hits`` counts the rows that match ``sought_license``.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    inputs = "licensed_trips", "role_borough_map", "zone_lookup"
    tables = {
        INPUT_TO_TABLE[name].removeprefix("marts."): read_input(spark, data_dir, name)
        for name in inputs
    }
    zones = warehouse.replace_tables("marts", tables)["dim_zone"]
    results = {}

    def read_as_each_role(stage: str) -> None:
        results.update(
            {
                (stage, role): warehouse.read(SECURE_TABLE, role_guard(warehouse, role))
                for role in roles
            }
        )

    for stage, policies in {
        "stored": [],
        "masked": [MASK_POLICY],
        "filtered": POLICIES,
    }.items():
        set_policies(warehouse, SECURE_TABLE, policies)
        read_as_each_role(stage)
    warehouse.table(ENTITLEMENT_TABLE).delete(
        f"{ROLE} = {sql_string_literal(revoked_role)}"
    )
    read_as_each_role("revoked")

    visible_trips = union_all(
        df.withColumns({"stage": lit(stage), ROLE: lit(role)})
        for (stage, role), df in results.items()
    )
    visible_trips = join_zones(
        visible_trips, zones, "pickup_zone_id", "left", borough="borough"
    ).withColumn("is_trip", lit(True))
    stage_role_pairs = create_literal_df(
        spark, build_schema(stage=STRING, role_name=STRING), results
    )
    return (
        union_all([visible_trips, stage_role_pairs])
        .groupBy("stage", ROLE)
        .agg(
            count("is_trip").alias("visible_trips"),
            F.sum("total_amount").alias("visible_revenue"),
            count_distinct("borough").alias("visible_boroughs"),
            count_distinct(LICENSE).alias("distinct_licenses"),
            count_if(col(LICENSE) == sought_license).alias("license_hits"),
        )
    )

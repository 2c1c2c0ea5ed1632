"""Access policies for licensed trips: license masking and row-level security by borough."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    format_string,
    isnotnull,
    lit,
    pmod,
    when,
    xxhash64,
)

from farehouse.functions.numbers import coalesce_zero
from farehouse.functions.text import concat_sorted_distinct
from farehouse.operators.data_tests import expect_rows
from farehouse.operators.joins import lookup_join, union_all
from farehouse.operators.numbering import sample_with_row_numbers
from farehouse.operators.policies import MASK, ROLE, Policies, RowAccess
from farehouse.operators.sampling import sample_rows
from farehouse.plans import YEAR
from farehouse.plans.model.dimensions import join_zones
from farehouse.plans.model.fact import find_fact_table, read_facts
from farehouse.session import checkpoint_result
from farehouse.sources.inputs import INPUT_TO_TABLE, has_input, input_query, read_input
from farehouse.sources.literals import create_literal_df
from farehouse.sources.schemas import INPUT_SCHEMAS
from farehouse.sources.warehouse import Warehouse

# Roles that are exempt from row filtering and masking.
PRIVILEGED_ROLES = ("ACCOUNTADMIN", "DATA_ENGINEER")
LICENSE = "driver_license"

SECURE_TABLE = INPUT_TO_TABLE["licensed_trips"]
GOVERNED_VIEW = "marts_governed_trips"
ENTITLEMENT_TABLE = INPUT_TO_TABLE["role_borough_map"]
ENTITLEMENT_SCHEMA = INPUT_SCHEMAS["role_borough_map"]
LICENSED_COLUMNS = INPUT_SCHEMAS["licensed_trips"].names

# Capped because role_visibility_proof inlines every role name into a single query.
MAX_ROLES = 10_000


def trip_policies(entitlements: str, zones: str) -> Policies:
    """Build the masking and row access policies from SQL queries for zones and active (``role_name``, ``borough``) grants."""
    grants = f"SELECT {ROLE}, zone_id AS pickup_zone_id FROM ({zones}) JOIN ({entitlements}) USING (borough)"
    return Policies(
        PRIVILEGED_ROLES,
        masked=[LICENSE],
        row_access=RowAccess("pickup_zone_id", grants),
    )


def load_active_policies(spark: SparkSession, data_dir: str) -> Policies:
    """Build both policies from the entitlements in ``data_dir``, resolved on each read. Access is denied by default."""
    entitlements = f"SELECT '' AS {ROLE}, '' AS borough WHERE false"
    if (
        has_input(spark, data_dir, "role_borough_map")
        or Warehouse(spark, data_dir).table(ENTITLEMENT_TABLE).exists()
    ):
        entitlements = input_query(spark, data_dir, "role_borough_map", live=True)
    return trip_policies(entitlements, input_query(spark, data_dir, "zone_lookup"))


def build_secure_sample(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse_dir: str | None = None,
    rows: int = 5000,
    year: int = YEAR,
) -> DataFrame:
    """Publish a random sample of fact rows with synthetic license numbers, as a table for testing policies.

    ``trip_id`` matches the stored fact table or, if there is none, one built from the same files.
    """
    columns = ["pickup_zone_id", "payment_type_id", "fare_amount", "total_amount"]
    if fact_table := find_fact_table(spark, data_dir, year):
        sampled_trips = sample_rows(fact_table.read(), rows)
    else:
        facts = read_facts(spark, data_dir, year).select("pickup_at", *columns)
        sampled_trips = sample_with_row_numbers(facts, "pickup_at", "trip_id", rows)
    license_number = pmod(xxhash64("trip_id"), 9_000_000) + 1_000_000
    licensed_trips = sampled_trips.select(
        "trip_id", *columns, format_string("DL-%d", license_number).alias(LICENSE)
    )
    return Warehouse(spark, warehouse_dir).table(SECURE_TABLE).replace(licensed_trips)


def masked_licenses_by_role(
    spark: SparkSession,
    data_dir: str,
    *,
    roles: Sequence[str] = (*PRIVILEGED_ROLES, "ANALYST"),
) -> DataFrame:
    """Return the licensed trips as each role sees them with only the masking policy applied.

    Each trip appears once per role. Null licenses are masked too, since a visible null would leak
    information.
    """
    trips_query = input_query(spark, data_dir, "licensed_trips")
    return spark.sql(
        Policies(PRIVILEGED_ROLES, masked=[LICENSE]).query_as_each(
            trips_query, LICENSED_COLUMNS, roles
        )
    )


def governed_trips_analyst(
    spark: SparkSession, data_dir: str, *, role: str = "ANALYST"
) -> DataFrame:
    """Publish and return the view ``marts_governed_trips``: the licensed trips as one role may see them.

    Privileged roles see everything. Any other sees the trips picked up in the boroughs granted to it, with
    the licence masked, and without a grant nothing at all. A grant or a revoke shows in the view's next read.
    """
    trips_query = input_query(spark, data_dir, "licensed_trips")
    query = load_active_policies(spark, data_dir).query_as(
        trips_query, LICENSED_COLUMNS, role
    )
    spark.sql(f"CREATE OR REPLACE TEMPORARY VIEW {GOVERNED_VIEW} AS {query}")
    return spark.sql(query)


def role_visibility_proof(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit what each role can see, and fail on unauthorized access to a borough or an unmasked license.

    The result has one row for each privileged role, each role in the entitlements, and PUBLIC, with its
    visible trips, revenue, boroughs and unmasked license count. All metrics come from reading the actual
    trips through the same query that backs the governed views.
    """
    zones = read_input(spark, data_dir, "zone_lookup")
    entitlements = read_input(spark, data_dir, "role_borough_map")
    built_in_roles = create_literal_df(
        spark,
        ENTITLEMENT_SCHEMA,
        [(role, None) for role in (*PRIVILEGED_ROLES, "PUBLIC")],
    )
    roles = union_all([built_in_roles, entitlements]).select(ROLE).dropna().distinct()
    expect_rows(roles, "roles", at_most=MAX_ROLES)

    trips_query = input_query(spark, data_dir, "licensed_trips")
    role_names = [name for (name,) in roles.collect()]
    visible_trips = spark.sql(
        load_active_policies(spark, data_dir).query_as_each(
            trips_query, LICENSED_COLUMNS, role_names
        )
    )
    metrics = count("*").alias("trips"), F.sum("total_amount").alias("revenue")
    visibility = join_zones(
        visible_trips, zones, "pickup_zone_id", "left", borough="borough"
    ).groupBy(ROLE, "borough")
    # A stored license may happen to equal the mask value.
    is_privileged = col(ROLE).isin(*PRIVILEGED_ROLES)
    is_readable = isnotnull(LICENSE) & (is_privileged | (col(LICENSE) != MASK))
    visibility = checkpoint_result(
        visibility.agg(*metrics, count_if(is_readable).alias("licenses"))
    )

    restricted = visibility.filter(~is_privileged)
    violations = lookup_join(restricted, entitlements, [ROLE, "borough"], "left_anti")
    expect_rows(violations, "boroughs seen without a grant", exactly=0)
    expect_rows(
        restricted.filter("licenses > 0"), "boroughs seen without the mask", exactly=0
    )
    return (
        union_all([visibility, roles])
        .groupBy(ROLE)
        .agg(
            coalesce_zero(F.sum("trips")).alias("visible_trips"),
            F.sum("revenue").alias("visible_revenue"),
            concat_sorted_distinct("borough").alias("boroughs"),
            coalesce_zero(F.sum("licenses")).alias("readable_licenses"),
        )
    )


def grant_borough_access(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse_dir: str | None = None,
    role: str = "ANALYST",
    borough: str = "Dunmarrow",
) -> DataFrame:
    """Grant a role access to a borough, and report its visible trips per borough before and after.

    If the warehouse has no entitlement table yet, it is initialized from the input entitlements, if any.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    zones = read_input(spark, data_dir, "zone_lookup")
    entitlements = warehouse.table(ENTITLEMENT_TABLE)
    if not entitlements.exists() and has_input(spark, data_dir, "role_borough_map"):
        entitlements.replace(read_input(spark, data_dir, "role_borough_map"))
    entitlements.create(ENTITLEMENT_SCHEMA)
    entitlements_query = f"SELECT * FROM {warehouse.live_view(ENTITLEMENT_TABLE)}"
    policies = trip_policies(
        entitlements_query, input_query(spark, data_dir, "zone_lookup")
    )
    query = policies.query_as(
        input_query(spark, data_dir, "licensed_trips"), LICENSED_COLUMNS, role
    )

    before = spark.sql(query).withColumn("stage", lit("before"))
    entitlements.append(create_literal_df(spark, ENTITLEMENT_SCHEMA, [(role, borough)]))
    after = spark.sql(query).withColumn("stage", lit("after"))
    return (
        join_zones(
            before.unionByName(after),
            zones,
            "pickup_zone_id",
            "left",
            borough="borough",
        )
        .groupBy("stage", "borough")
        .agg(count("*").alias("trips"), F.sum("total_amount").alias("revenue"))
    )


def masked_trip_exposure(
    spark: SparkSession, data_dir: str, *, crowd: int = 5
) -> DataFrame:
    """Measure re-identification risk per borough, using k-anonymity over the unmasked columns.

    Zone, payment type and amounts are quasi-identifiers, known to anyone with a receipt. ``unique_trips`` have
    a unique combination of them, and ``exposed_trips`` are in an equivalence class smaller than ``crowd``.
    """
    quasi_identifiers = (
        "pickup_zone_id",
        "payment_type_id",
        "fare_amount",
        "total_amount",
    )
    equivalence_classes = (
        read_input(spark, data_dir, "licensed_trips")
        .groupBy(*quasi_identifiers)
        .count()
    )
    zones = read_input(spark, data_dir, "zone_lookup")
    class_size = col("count")
    return (
        join_zones(equivalence_classes, zones, "pickup_zone_id", borough="borough")
        .groupBy("borough")
        .agg(
            F.sum(class_size).alias("trips"),
            count_if(class_size == 1).alias("unique_trips"),
            coalesce_zero(F.sum(when(class_size < crowd, class_size))).alias(
                "exposed_trips"
            ),
        )
    )

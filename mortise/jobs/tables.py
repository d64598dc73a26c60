"""Schemas, paths and loaders for the parcel carrier's tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from mortise.session import run_concurrently
from mortise.sources.tables import conform
from mortise.sources.views import publish

_ROSTER_SCHEMA = "depot BIGINT NOT NULL, van STRING, shift STRING"

SCHEMAS = {
    "parcels": "depot BIGINT NOT NULL, item STRING, size_class STRING",
    "vans": _ROSTER_SCHEMA,
    "vans_next": _ROSTER_SCHEMA,
    "shifts": "slot BIGINT NOT NULL, shift STRING, pay_band STRING",
    "parcel_feed": "line_id BIGINT NOT NULL, raw_line STRING",
    "depots": "depot BIGINT NOT NULL, depot_name STRING, area STRING, parent_depot BIGINT",
    "depot_changes": (
        "change_id BIGINT NOT NULL, depot BIGINT NOT NULL, op STRING, depot_name STRING, "
        "area STRING, parent_depot BIGINT, changed_at TIMESTAMP NOT NULL"
    ),
    "scans": (
        "scan_id BIGINT NOT NULL, depot BIGINT, van STRING, outcome STRING, "
        "scanned_at TIMESTAMP, received_at TIMESTAMP NOT NULL"
    ),
    "van_stops": (
        "stop_id BIGINT NOT NULL, depot BIGINT, van STRING, arrived_at TIMESTAMP, "
        "left_at TIMESTAMP, received_at TIMESTAMP NOT NULL"
    ),
    "site_listings": "site_id BIGINT NOT NULL, site_name STRING, area STRING",
    "site_labels": "site_id BIGINT NOT NULL, depot BIGINT, fold STRING NOT NULL",
    "customer": "c_custkey BIGINT NOT NULL, c_name STRING",
    "orders": (
        "o_orderkey BIGINT NOT NULL, o_custkey BIGINT, o_orderstatus STRING, "
        "o_orderdate TIMESTAMP_NTZ, o_orderpriority STRING"
    ),
}


def table_path(data_dir: str, name: str) -> str:
    """Return the path to a table's Parquet file or directory."""
    return f"{data_dir}/{name}.parquet"


def load_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema, avoiding a Spark job for schema inference."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def load_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read multiple tables and return them in the given order."""
    return [load_table(spark, data_dir, name) for name in names]


def register_tables(spark: SparkSession, data_dir: str, *names: str) -> None:
    """Register each table as a temp view with the same name."""
    publish(**{name: load_table(spark, data_dir, name) for name in names})


def load_validated_tables(
    spark: SparkSession, data_dir: str, *names: str
) -> dict[str, DataFrame]:
    """Return tables by name, raising on a missing column, type mismatch or NOT NULL violation."""

    def load_and_validate(name: str) -> DataFrame:
        return conform(spark.read.parquet(table_path(data_dir, name)), SCHEMAS[name])

    return dict(zip(names, run_concurrently(spark, load_and_validate, names)))


def register_validated_tables(spark: SparkSession, data_dir: str, *names: str) -> None:
    """Validate tables with :func:`load_validated_tables` and register them as temp views."""
    publish(**load_validated_tables(spark, data_dir, *names))

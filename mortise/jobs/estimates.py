"""Low-cost estimates for deciding whether and how to run a large join."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from mortise.jobs.tables import load_table, load_tables
from mortise.operators import estimates
from mortise.operators.bloom import BloomFilter
from mortise.operators.joins import sampled_join


def approx_join_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the size of each equi-join of parcels and vans, within 10% or 2% of input rows."""
    parcels, vans = load_tables(spark, data_dir, "parcels", "vans")
    return estimates.estimate_join_sizes(
        parcels, vans, "depot", of_size=0.1, of_input=0.02
    )


def approx_key_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the depot key overlap of each pair of tables, to find joins worth running."""
    table_names = ("depots", "parcels", "scans", "van_stops", "vans")
    tables = {name: load_table(spark, data_dir, name) for name in table_names}
    return estimates.estimate_key_overlap(tables, "depot")


def approx_hot_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find depots with at least 1% of all parcels, with counts accurate to 0.2% of the total."""
    parcels = load_table(spark, data_dir, "parcels")
    return estimates.estimate_frequent_keys(parcels, "depot", share=0.01, error=0.002)


def approx_semi_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return parcels that may have a van, using a Bloom filter (no false negatives)."""
    parcels, vans = load_tables(spark, data_dir, "parcels", "vans")
    return BloomFilter.of(vans, "depot").thin(parcels, "depot")


def join_key_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full outer join parcels and vans on a deterministic 10% sample of depots, as a trial run."""
    parcels, vans = load_tables(spark, data_dir, "parcels", "vans")
    return sampled_join(parcels, vans, "depot", "full", fraction=0.1)

"""Coverage checks and relational division against a set of required values."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mortise.functions.columns import column, columns
from mortise.operators.counting import count_rows_per_key
from mortise.operators.joins import join


def coverage(
    subjects: DataFrame, facts: DataFrame, required: DataFrame, key: str, value: str
) -> DataFrame:
    """Return the fact count ``n_rows`` for each subject and required value, or 0 if there are none.

    Counts are joined as one map per subject before the cross join, so the cross product is never
    shuffled. Each map has at most one entry per required value.
    """
    required_values = _distinct_required_values(required, value)
    counts = (
        _count_required_facts(facts, required_values, key, value)
        .groupBy(column(key))
        .agg(
            F.map_from_entries(F.collect_list(F.struct(column(value), "n_rows"))).alias(
                "__rows"
            )
        )
    )
    cross_product = join(
        subjects.select(column(key)).join(counts, key, "left"),
        required_values,
        how="cross",
    )
    n_rows = F.coalesce(F.try_element_at("__rows", column(value)), F.lit(0))
    return cross_product.select(*columns([key, value]), n_rows.alias("n_rows"))


def relational_divide(
    subjects: DataFrame, facts: DataFrame, required: DataFrame, key: str, value: str
) -> DataFrame:
    """Return the subjects that have a fact for every required value (relational division).

    If there are no required values, all subjects are returned.
    """
    required_values = _distinct_required_values(required, value)
    covered_counts = (
        _count_required_facts(facts, required_values, key, value)
        .groupBy(column(key))
        .agg(F.count("*").alias("__covered"))
    )
    return (
        subjects.join(covered_counts, key, "left")
        .filter(
            F.coalesce("__covered", F.lit(0))
            == required_values.agg(F.count("*")).scalar()
        )
        .select(*columns(subjects.columns))
    )


def _distinct_required_values(required: DataFrame, value: str) -> DataFrame:
    return required.select(column(value)).filter(column(value).isNotNull()).distinct()


def _count_required_facts(
    facts: DataFrame, required_values: DataFrame, key: str, value: str
) -> DataFrame:
    """Count facts per key and required value as ``n_rows``."""
    return count_rows_per_key(
        join(facts.select(*columns([key, value])), required_values, value, "semi"),
        [key, value],
    )

"""Build an SCD Type 2 history table from an initial snapshot and its change log."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mortise.functions.columns import column, columns, columns_except
from mortise.operators.as_of import as_of_join
from mortise.sinks.scratch import materialize_if_large
from mortise.sinks.updates import UPSERT, ChangeLayout

_INITIAL_VERSION_OFFSET = 2**62


def build_version_history(
    initial: DataFrame, changes: DataFrame, layout: ChangeLayout
) -> DataFrame:
    """Return each version's key, ``valid_from``, ``valid_to``, other version columns and values.

    The layout's first version column is the effective timestamp of a change. Changes with the same
    key and timestamp are deduplicated to the highest version. An upsert opens a version, and the
    key's next change closes it. Initial rows have a null ``valid_from``, and current versions have
    a null ``valid_to``.
    """
    key, (time_col, *tiebreak_cols) = layout.key, layout.version
    latest_change = F.max_by(
        F.struct(*columns(changes.columns)), F.struct(*columns(layout.version))
    )
    valid_changes = changes.filter(layout.is_usable() & column(time_col).isNotNull())
    deduped = (
        valid_changes.groupBy(column(key), column(time_col))
        .agg(latest_change.alias("__row"))
        .select("__row.*")
    )
    deduped = materialize_if_large(deduped.withColumnRenamed(time_col, "valid_from"))
    upserts = deduped.filter(column(layout.operation) == UPSERT)
    versions = initial.unionByName(upserts, allowMissingColumns=True)

    # Negate the timestamps so that the backward as-of join finds the next change. Unlike a window
    # partitioned by key, the as-of join splits a hot key into slices.
    negated_time = -F.unix_micros("valid_from")
    history = as_of_join(
        versions.withColumn(
            "__after", F.coalesce(negated_time - 1, F.lit(_INITIAL_VERSION_OFFSET))
        ),
        deduped.select(
            column(key),
            negated_time.alias("__at"),
            F.col("valid_from").alias("valid_to"),
        ),
        key,
        "__after",
        "__at",
    )
    output_names = [
        key,
        "valid_from",
        "valid_to",
        *tiebreak_cols,
        *columns_except(initial, [key]),
    ]
    return history.select(*columns(output_names))

"""Row-limited previews of large tables."""

from __future__ import annotations

from pyspark.sql import DataFrame

from mortise.functions.columns import columns

PREVIEW_ROWS = 20


def preview(df: DataFrame, num_rows: int = PREVIEW_ROWS) -> DataFrame:
    """Return a deterministic preview: the first ``num_rows`` ordered by all columns, nulls last.

    Each task keeps only its own top N rows, which avoids a full sort or shuffle.
    """
    return df.orderBy(*[col.asc_nulls_last() for col in columns(df.columns)]).limit(
        num_rows
    )


def first_rows(df: DataFrame, num_rows: int) -> DataFrame:
    """Return the first ``num_rows`` as a local DataFrame, scanning only the partitions needed.

    By contrast, a ``limit`` that is written or collected through Arrow runs a task per partition.
    """
    spark, source_jdf = df.sparkSession, df._jdf
    local_jdf = spark._jsparkSession.createDataFrame(
        source_jdf.takeAsList(num_rows), source_jdf.schema()
    )
    return DataFrame(local_jdf, spark)

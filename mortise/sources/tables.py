"""Schema enforcement for DataFrames."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from mortise.functions.columns import all_not_null, column, columns


class SchemaViolation(ValueError):
    """Raised when data does not conform to its declared schema."""


def from_rows(spark: SparkSession, rows: Iterable[tuple], schema: str) -> DataFrame:
    """Create a DataFrame from local rows and a DDL schema like ``"depot INT NOT NULL, item STRING"``.

    Nulls in required columns, type mismatches and out-of-range integers raise
    :class:`SchemaViolation`.
    """
    try:
        return spark.createDataFrame(list(rows), schema, verifySchema=True)
    except (TypeError, ValueError) as error:
        raise SchemaViolation(str(error)) from error


def conform(df: DataFrame, schema: str) -> DataFrame:
    """Validate column types and ``NOT NULL`` constraints, then select the declared columns.

    Spark ignores ``NOT NULL`` when reading files, so this scans for nulls explicitly. On Parquet,
    the filter is pushed down and skips row groups whose statistics report no nulls. Required
    columns are non-nullable in the result.
    """
    expected_schema = StructType.fromDDL(schema)
    actual_types = {
        field.name.lower(): field.dataType.simpleString() for field in df.schema
    }
    for field in expected_schema:
        expected = field.dataType.simpleString()
        actual = actual_types.get(field.name.lower(), "missing")
        if actual != expected:
            raise SchemaViolation(
                f"column {field.name} must be {expected}, but is {actual}"
            )

    required_columns = [field.name for field in expected_schema if not field.nullable]
    if required_columns:
        invalid_row = (
            df.select(*columns(required_columns))
            .filter(~all_not_null(required_columns))
            .first()
        )
        if invalid_row is not None:
            null_column = required_columns[invalid_row.index(None)]
            raise SchemaViolation(f"column {null_column} is required, but holds a null")
    return df.select(
        *[conform_to_field(column(field.name), field) for field in expected_schema]
    )


def conform_to_field(value: Column, field: StructField) -> Column:
    """Alias a validated column to the field's name, making it non-nullable if the field requires."""
    if field.nullable:
        return value.alias(field.name)
    # Spark infers a coalesce ending in a literal as non-nullable. The literal is never reached.
    jvm = SparkSession.active()._jvm
    data_type = jvm.org.apache.spark.sql.types.DataType.fromJson(field.dataType.json())
    default_literal = jvm.org.apache.spark.sql.catalyst.expressions.Literal.default(
        data_type
    )
    default_literal = Column(
        jvm.org.apache.spark.sql.classic.ExpressionUtils.column(default_literal)
    )
    null_error = F.raise_error(f"column {field.name} is required, but holds a null")
    return F.coalesce(value, null_error, default_literal).alias(field.name)

"""Strict parsing of raw delimited lines against a schema.

Spark's CSV reader trims, unquotes and coerces values. Feeds with a declared schema need stricter
handling: text is preserved verbatim, and malformed lines are rejected with a reason.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, StringType, StructField, StructType

from mortise.functions.columns import column, columns, columns_except
from mortise.sources.tables import conform_to_field

# Anchor with \z because $ would also match before a trailing newline.
_INTEGER = r"\A-?[0-9]+\z"


@dataclass(frozen=True)
class ParsedLines:
    """The result of parsing. Every input row is in exactly one of the two DataFrames."""

    valid: DataFrame
    rejected: DataFrame


def parse_lines(
    lines_df: DataFrame, text_column: str, schema: str, separator: str = "\t"
) -> ParsedLines:
    """Parse and validate ``text_column`` against a DDL schema of integer and string fields.

    In ``valid``, typed fields replace the text column; empty fields become null, and required
    fields are non-nullable. ``rejected`` keeps the input columns and adds a ``reason`` for the
    first failed check: ``field_count``, ``null_key`` (a required field is empty), ``not_integer``
    or ``out_of_range``.
    """
    expected_schema = StructType.fromDDL(schema)
    # Exploding a one-element array makes Spark split each line once instead of once per check.
    split_expr = F.explode(
        F.array(F.split(column(text_column), re.escape(separator), -1))
    )
    parts = F.col("__parts")
    raw_values = [
        F.nullif(F.get(parts, index), F.lit(""))
        for index in range(len(expected_schema))
    ]

    reason = F.when(
        parts.isNull() | (F.size(parts) != len(expected_schema)), "field_count"
    )
    for field, value in zip(expected_schema, raw_values):
        for is_invalid, reason_code in _build_field_checks(field, value):
            reason = reason.when(is_invalid, reason_code)

    typed_columns = [
        conform_to_field(value.try_cast(field.dataType), field)
        for field, value in zip(expected_schema, raw_values)
    ]
    split_df = lines_df.withColumn("__parts", split_expr)
    return ParsedLines(
        valid=split_df.filter(reason.isNull()).select(
            *columns(columns_except(lines_df, [text_column])), *typed_columns
        ),
        rejected=split_df.filter(reason.isNotNull())
        .withColumn("reason", reason)
        .drop("__parts"),
    )


def _build_field_checks(field: StructField, value: Column) -> list[tuple[Column, str]]:
    """Return the (failure condition, reason code) pairs for a field, in order of precedence."""
    checks = [] if field.nullable else [(value.isNull(), "null_key")]
    if isinstance(field.dataType, IntegralType):
        checks.append((~value.rlike(_INTEGER), "not_integer"))
        checks.append(
            (
                value.isNotNull() & value.try_cast(field.dataType).isNull(),
                "out_of_range",
            )
        )
    elif not isinstance(field.dataType, StringType):
        raise ValueError(f"field {field.name} must be an integer or a string")
    return checks

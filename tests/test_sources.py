"""Tests for schema validation, delimited line parsing, temporary views and previews."""

from __future__ import annotations

from collections import Counter

import pytest

from mortise import SchemaViolation, conform, from_rows, preview, publish
from mortise.sources.delimited import parse_lines
from mortise.sources.views import temporary_view
from tests.support import to_multiset, table

SCHEMA = "depot INT NOT NULL, item STRING, size STRING"

# Synthetic input lines, most of them deliberately malformed.
VALID_LINES = {
    "7\tlamp\tsmall": (7, "lamp", "small"),
    "-0\t\t": (0, None, None),
    f"{'0' * 40}12\t007\tnull": (12, "007", "null"),
    '-2147483648\t "a" \tb\n': (-2147483648, ' "a" ', "b\n"),
}
INVALID_LINES = {
    None: "field_count",
    "": "field_count",
    "7\tlamp": "field_count",
    "\t\t\t": "field_count",
    "\tlamp\tsmall": "null_key",
    "depot\titem\tsize": "not_integer",
    " 7\ta\tb": "not_integer",
    "7\n\ta\tb": "not_integer",
    "+7\ta\tb": "not_integer",
    "7.0\ta\tb": "not_integer",
    "-\ta\tb": "not_integer",
    "٧\ta\tb": "not_integer",
    "2147483648\ta\tb": "out_of_range",
    f"-{'9' * 60}\ta\tb": "out_of_range",
}


def test_each_line_is_parsed_or_rejected_with_reason(spark):
    lines = table(
        spark, [(line,) for line in [*VALID_LINES, *INVALID_LINES]] * 2, "line STRING"
    )
    parsed = parse_lines(lines, "line", SCHEMA)
    assert parsed.valid.dtypes == [
        ("depot", "int"),
        ("item", "string"),
        ("size", "string"),
    ]
    assert to_multiset(parsed.valid) == Counter([*VALID_LINES.values()] * 2)
    assert to_multiset(parsed.rejected) == Counter([*INVALID_LINES.items()] * 2)


def test_parse_lines_supports_custom_separator_and_nullable_integers(spark):
    lines = table(spark, [("a|",), ("b|127",), ("c|128",), ("|1",)], "line STRING")
    parsed = parse_lines(
        lines, "line", "name STRING NOT NULL, n TINYINT", separator="|"
    )
    assert to_multiset(parsed.valid) == Counter([("a", None), ("b", 127)])
    assert to_multiset(parsed.rejected) == Counter(
        [("c|128", "out_of_range"), ("|1", "null_key")]
    )


def test_parse_lines_rejects_unsupported_field_types(spark):
    with pytest.raises(ValueError, match="integer or a string"):
        parse_lines(table(spark, [], "line STRING"), "line", "weight DOUBLE")


@pytest.mark.parametrize("key", [None, "7", 2**31])
def test_from_rows_rejects_schema_violations(spark, key):
    with pytest.raises(SchemaViolation):
        from_rows(spark, [(key, "lamp", "small")], SCHEMA)


@pytest.mark.parametrize(
    ("row", "schema", "message"),
    [
        ((None, "a", "b"), SCHEMA, "depot is required"),
        (
            ("1", "a", "b"),
            "depot STRING, item STRING, size STRING",
            "must be int, but is string",
        ),
        ((1, "a"), "depot INT, item STRING", "size must be string, but is missing"),
    ],
)
def test_conform_rejects_schema_violations(spark, row, schema, message):
    with pytest.raises(SchemaViolation, match=message):
        conform(table(spark, [row], schema), SCHEMA)


def test_conform_selects_only_declared_columns(spark):
    wide_df = table(
        spark, [("b", 0, None, 1)], "size STRING, other INT, item STRING, depot INT"
    )
    assert to_multiset(conform(wide_df, SCHEMA)) == Counter([(1, None, "b")])


def test_publish_replaces_existing_view(spark):
    publish(numbers=spark.range(5))
    publish(numbers=spark.range(2))
    assert spark.sql("SELECT *  -- all of them\nFROM numbers").count() == 2


def test_query_remains_valid_after_temporary_view_is_dropped(spark):
    with temporary_view(spark.range(3)) as view_name:
        query = spark.sql(f"SELECT * FROM {view_name}")
    assert not spark.catalog.tableExists(view_name)
    assert query.count() == 3


def test_preview_sorts_by_code_point_with_nulls_last(spark):
    sorted_rows = [
        (1, "B"),
        (1, "a"),
        (1, "a"),
        (1, "￮"),
        (1, "\U0001f4e6"),
        (1, None),
        (2, ""),
    ]
    df = table(spark, sorted_rows[::-1], "k INT, text STRING")
    assert [tuple(row) for row in preview(df, 6).collect()] == sorted_rows[:6]

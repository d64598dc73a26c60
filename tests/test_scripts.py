"""Tests for splitting and running SQL scripts with multiple statements and comments."""

from __future__ import annotations

import pytest

from mortise import conform, run_sql
from mortise.sources.delimited import parse_lines
from mortise.sources.scripts import split_statements
from tests.support import to_multiset, nested_loop_join, table


@pytest.mark.parametrize(
    ("text", "statements"),
    [
        ("a; b;; -- done", ["a", "b"]),
        ("a -- it's; no end \\\nb", ["a \nb"]),
        ("""'--;' "--;" `--;`; b""", ["""'--;' "--;" `--;`""", "b"]),
        (r"'it\'s;' 'it''s;'; r'\'; b", [r"'it\'s;' 'it''s;'", r"r'\'", "b"]),
        (
            "a /*+ it's; -- a hint */ b; /* only a remark */",
            ["a /*+ it's; -- a hint */ b"],
        ),
    ],
)
def test_split_ignores_delimiters_inside_quotes_and_comments(text, statements):
    assert split_statements(text) == statements


def test_comments_line_breaks_and_case_do_not_affect_results(spark):
    left = [(1, "a"), (1, "a"), (2, None)]
    right = [(1, "x"), (3, "y")]
    tables = {
        "a": table(spark, left, "k INT, x STRING"),
        "b": table(spark, right, "j INT, y STRING"),
    }
    commented_sql = "-- first\nselect *\nfrom a l\nleft join -- or: LEFT OUTER;\n b r\non L.k = R.j;"
    for sql in ("SELECT * FROM a LEFT JOIN b ON k = j", commented_sql):
        assert to_multiset(run_sql(spark, sql, tables)) == nested_loop_join(
            left, right, "left"
        )
    with pytest.raises(ValueError, match="no statement"):
        run_sql(spark, "-- nothing", tables)


def test_required_columns_are_not_nullable_in_sql(spark):
    schema = "k INT NOT NULL, x STRING"
    parsed_df = parse_lines(
        table(spark, [("1\ta",), ("\tb",)], "line STRING"), "line", schema
    ).valid
    for validated_df in (
        parsed_df,
        conform(table(spark, [(1, "a")], "k INT, x STRING"), schema),
    ):
        result = run_sql(spark, "FROM checked", {"checked": validated_df})
        assert [field.nullable for field in result.schema] == [False, True]
        assert result.filter("k > 0").collect() == [(1, "a")]

"""Tests for the seven join types across all their forms and aliases."""

from __future__ import annotations

from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from mortise import (
    JoinCatalog,
    aliased_join,
    from_rows,
    join,
    publish,
    sql_join,
    standard_join,
)
from mortise.functions.columns import get_joined_column_names
from mortise.operators import sql_joins
from mortise.operators.catalog import FORMS
from mortise.operators.joins import (
    full_join_with_presence,
    join_where,
    text_join,
    unmatched,
)
from mortise.plans.hot_keys import NO_SKEW
from mortise.plans.kinds import (
    API_JOIN_ALIASES,
    SQL_JOIN_ALIASES,
    get_alternate_aliases,
)
from mortise.session import scoped_settings
from tests.support import (
    KEYED_KINDS,
    LARGE_TABLE_SETTINGS,
    to_multiset,
    nested_loop_join,
    get_physical_plan,
    table,
)

PARCEL_SCHEMA = "depot INT NOT NULL, item STRING, size STRING"
VAN_SCHEMA = "depot INT NOT NULL, van STRING, shift STRING"

BOOK = (10, "book", "small")
LAMP = (20, "lamp", "medium")
MUG = (50, "mug", "tiny")
DESK = (30, "desk", "large")
CHAIR = (30, "chair", "bulky")
PARCELS = [BOOK, LAMP, DESK, CHAIR, MUG, MUG]

DAWN = (10, "V-01", "dawn")
MORNING = (20, "V-02", "morning")
NOON = (20, "V-03", "noon")
AFTERNOON = (40, "V-04", "afternoon")
EVENING = (50, "V-05", "evening")
NIGHT = (60, "V-06", "night")
VANS = [DAWN, MORNING, NOON, AFTERNOON, EVENING, NIGHT]

NULL_ROW = (None, None, None)
MATCHED_ROWS = [BOOK + DAWN, LAMP + MORNING, LAMP + NOON, MUG + EVENING, MUG + EVENING]
UNMATCHED_PARCELS = [DESK + NULL_ROW, CHAIR + NULL_ROW]
UNMATCHED_VANS = [NULL_ROW + AFTERNOON, NULL_ROW + NIGHT]
EXPECTED = {
    "inner": MATCHED_ROWS,
    "left": MATCHED_ROWS + UNMATCHED_PARCELS,
    "right": MATCHED_ROWS + UNMATCHED_VANS,
    "full": MATCHED_ROWS + UNMATCHED_PARCELS + UNMATCHED_VANS,
    "anti": [DESK, CHAIR],
    "semi": [BOOK, LAMP, MUG, MUG],
    "cross": [parcel + van for parcel in PARCELS for van in VANS],
}


@pytest.fixture
def parcels(spark):
    return table(spark, PARCELS, PARCEL_SCHEMA)


@pytest.fixture
def vans(spark):
    return table(spark, VANS, VAN_SCHEMA)


@pytest.mark.parametrize(("how", "form"), FORMS)
def test_each_form_returns_expected_rows_and_columns(spark, parcels, vans, how, form):
    publish(parcels=parcels, vans=vans)
    result = JoinCatalog(spark, "parcels", "vans", "depot").result(how, form)
    assert to_multiset(result) == Counter(EXPECTED[how])
    if how in ("anti", "semi"):
        assert result.columns == ["depot", "item", "size"]
    else:
        assert result.columns == [
            "left_depot",
            "item",
            "size",
            "right_depot",
            "van",
            "shift",
        ]


def test_aliases_resolve_to_canonical_join_type(spark, parcels, vans):
    publish(parcels=parcels, vans=vans)
    assert (
        len(get_alternate_aliases(API_JOIN_ALIASES)),
        len(get_alternate_aliases(SQL_JOIN_ALIASES)),
    ) == (11, 5)
    for how, kind in get_alternate_aliases(API_JOIN_ALIASES).items():
        assert to_multiset(join(parcels, vans, "depot", how)) == Counter(
            EXPECTED[kind.value]
        ), how
    for keywords, kind in get_alternate_aliases(SQL_JOIN_ALIASES).items():
        result = sql_join(spark, "parcels", keywords.lower(), "vans", "depot")
        assert to_multiset(result) == Counter(EXPECTED[kind.value]), keywords


@pytest.mark.parametrize(
    ("how", "nullable"),
    [
        ("inner", []),
        ("left", ["right"]),
        ("right", ["left"]),
        ("full", ["left", "right"]),
    ],
)
def test_join_key_is_nullable_only_on_null_padded_side(spark, how, nullable):
    inputs = from_rows(spark, PARCELS, PARCEL_SCHEMA), from_rows(
        spark, VANS, VAN_SCHEMA
    )
    schema = join(*inputs, "depot", how).schema
    assert [
        side for side in ("left", "right") if schema[f"{side}_depot"].nullable
    ] == nullable


@pytest.mark.parametrize(
    ("left", "right"),
    [
        ([(10, "a"), (None, "b"), (20, "c")], [(10, None), (None, "y"), (30, "z")]),
        ([(10, "a"), (20, "b")], []),
        ([], [(10, "x"), (20, "y")]),
    ],
    ids=["null keys and a match without content", "empty right", "empty left"],
)
def test_all_forms_on_edge_cases(spark, left, right):
    publish(
        a=table(spark, left, "k INT, x STRING"),
        b=table(spark, right, "k INT, y STRING"),
    )
    for (how, form), result in JoinCatalog(spark, "a", "b", "k").results().items():
        if (how, form) == ("cross", "standard_sql"):
            expected = nested_loop_join(
                left, right, "full", lambda *_: True, widths=(2, 2)
            )
        else:
            expected = nested_loop_join(left, right, how, widths=(2, 2))
        assert to_multiset(result) == expected, (how, form)


@pytest.mark.parametrize(
    ("left", "right"), [(PARCELS, VANS), (PARCELS, []), ([], VANS), ([], [])]
)
def test_standard_cross_join_of_two_large_tables(
    spark, as_if_large, monkeypatch, left, right
):
    monkeypatch.setattr(sql_joins, "_FULL_JOIN_BROADCAST_BYTES", -1)
    publish(
        parcels=table(spark, left, PARCEL_SCHEMA), vans=table(spark, right, VAN_SCHEMA)
    )
    with pytest.raises(ValueError, match="padded_cross_join"):
        standard_join(spark, "parcels", "cross", "vans")
    result = sql_joins.padded_cross_join(spark, "parcels", "vans")
    assert "BroadcastExchange" not in get_physical_plan(result)
    assert to_multiset(result) == nested_loop_join(
        left, right, "full", lambda *_: True, widths=(3, 3)
    )


_rows = st.lists(
    st.tuples(st.sampled_from([None, 1, 1, 1, 2, 3]), st.sampled_from([None, "", "a"])),
    max_size=25,
)


@settings(max_examples=20, deadline=None, derandomize=True, database=None)
@given(
    left=_rows, right=_rows, how=st.sampled_from(KEYED_KINDS), null_safe=st.booleans()
)
def test_join_matches_nested_loop_reference_on_generated_inputs(
    spark, left, right, how, null_safe
):
    def matches(a, b):
        return a[0] == b[0] and (null_safe or a[0] is not None)

    with scoped_settings(spark, LARGE_TABLE_SETTINGS):
        tables = table(spark, left, "k INT, x STRING"), table(
            spark, right, "j BIGINT, x STRING"
        )
        result = to_multiset(join(*tables, {"k": "j"}, how, null_safe=null_safe))
    assert result == nested_loop_join(left, right, how, matches, widths=(2, 2))


@pytest.mark.parametrize(
    ("on", "how", "message"),
    [
        (None, "inner", "at least one key"),
        ([], "left", "at least one key"),
        ("depot", "cross", "takes no key"),
        ("depot", "sideways", "unknown join type"),
    ],
)
def test_rejects_arguments_spark_would_misinterpret(parcels, vans, on, how, message):
    with pytest.raises(ValueError, match=message):
        join(parcels, vans, on, how)


def test_sql_join_leaves_views_and_caches_unchanged(spark, parcels, vans, as_if_large):
    publish(parcels=parcels.cache(), vans=vans)
    tables_before = spark.catalog.listTables()
    assert (
        sql_join(spark, "parcels", "SEMI JOIN", "vans", "depot", skew=NO_SKEW).count()
        == 4
    )
    assert (
        spark.catalog.isCached("parcels")
        and spark.catalog.listTables() == tables_before
    )
    parcels.unpersist()


def test_sql_join_rejects_bare_outer_join(spark):
    with pytest.raises(ValueError, match="unknown join type"):
        sql_join(spark, "parcels", "OUTER JOIN", "vans", "depot")


def test_non_equi_condition_is_passed_through_to_spark(parcels, vans):
    result = join(parcels, vans, parcels.depot > vans.depot, "left")
    assert to_multiset(result) == nested_loop_join(
        PARCELS, VANS, "left", lambda a, b: a[0] > b[0]
    )


def test_aliased_self_join_is_case_insensitive(parcels, either_size):
    joined = aliased_join({"one": parcels, "Other": parcels}, "DEPOT")
    assert joined.columns == parcels.columns * 2
    expected = Counter((a[1], b[1]) for a in PARCELS for b in PARCELS if a[0] == b[0])
    assert to_multiset(joined.select("ONE.item", "other.item")) == expected


def test_supports_special_character_column_names_and_complex_types(spark, either_size):
    def make_input_df(label):
        return spark.range(2).select(
            F.lit(1.0).alias("the `key`.{x}"),
            F.create_map(F.lit(label), "id").alias("Tags"),
            F.parse_json(F.lit("[1]")).alias(f"{label} json"),
        )

    publish(a=make_input_df("a"), b=make_input_df("b"))
    for result in (
        join(make_input_df("a"), make_input_df("b"), "the `key`.{x}", "full"),
        sql_join(spark, "a", "FULL JOIN", "b", "the `key`.{x}"),
    ):
        pairs = result.select(F.col("left_Tags")["a"], F.col("right_Tags")["b"])
        assert to_multiset(pairs) == Counter([(0, 0), (0, 1), (1, 0), (1, 1)])


def test_prefixed_column_names_do_not_collide_with_existing_columns():
    names = get_joined_column_names(["k", "left_k", "a"], ["K", "b"])
    assert names == ["left_left_k", "left_k", "a", "right_K", "b"]


@pytest.mark.parametrize("how", KEYED_KINDS)
def test_rows_failing_single_side_predicate_are_unmatched(spark, how):
    left = [(1, "big"), (1, "small"), (1, None), (2, "big")]
    right = [(1, 5), (1, None), (2, 0)]
    tables = table(spark, left, "k INT, size STRING"), table(
        spark, right, "k INT, n INT"
    )
    predicates = {"left_test": F.col("size") == "big", "right_test": F.col("n") > 0}
    expected = nested_loop_join(
        left, right, how, lambda a, b: a == (b[0], "big") and b[1] == 5
    )
    assert to_multiset(join_where(*tables, "k", how, **predicates)) == expected


def test_unmatched_returns_rows_excluded_from_inner_join(parcels, vans):
    assert to_multiset(unmatched(parcels, vans, "depot")) == Counter(
        UNMATCHED_PARCELS + UNMATCHED_VANS
    )


def test_presence_indicator_handles_null_keys(spark):
    left = table(spark, [(1, None), (None, None)], "k INT, x STRING")
    right = table(spark, [(1, None), (None, None)], "j INT, y STRING")
    result = full_join_with_presence(left, right, {"k": "j"}).select("k", "presence")
    assert to_multiset(result) == Counter(
        [(1, "both"), (None, "left_only"), (None, "right_only")]
    )


def test_text_join_normalizes_only_ascii_case_and_spaces(spark):
    left = [("  North   YARD ",), ("North\tYard",), ("ÅS",), ("  ",), (None,)]
    right = [("north yard",), ("ås",), ("Ås",), ("",)]
    result = text_join(
        table(spark, left, "a STRING"), table(spark, right, "b STRING"), {"a": "b"}
    )
    assert to_multiset(result) == Counter(
        [("  North   YARD ", "north yard"), ("ÅS", "Ås")]
    )

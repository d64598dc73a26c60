"""Results, previews, summaries and equivalence checks for all 17 join forms over two tables."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce
from itertools import starmap
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mortise.functions.columns import (
    columns,
    get_joined_column_names,
    typed_null_columns,
    total,
)
from mortise.operators.compare import bag_diff, multiset_digest
from mortise.operators.counting import blocks, joined_row_count
from mortise.operators.joins import join
from mortise.operators.sql_joins import (
    STANDARD_KINDS,
    padded_cross_join,
    sql_join,
    standard_join,
)
from mortise.plans.hot_keys import NO_SKEW, SkewProfile
from mortise.plans.keys import JoinKeys, On
from mortise.plans.kinds import JoinKind
from mortise.session import run_concurrently
from mortise.sinks.preview import PREVIEW_ROWS, first_rows
from mortise.sinks.scratch import materialize, materialize_all
from mortise.sources.views import temporary_view

CROSS_PREVIEW_ROWS = 36


class JoinForm(NamedTuple):
    """A join type and the syntax used to express it: ``api``, ``sql`` or ``standard_sql``."""

    join_type: str
    form: str


FORMS = (
    *[JoinForm(kind.value, form) for kind in JoinKind for form in ("api", "sql")],
    *[JoinForm(kind.value, "standard_sql") for kind in STANDARD_KINDS],
)


class JoinCatalog:
    """Joins between two tables registered in ``spark`` under the names ``left`` and ``right``.

    Cross joins pair ``left`` with the table named ``cross_with``, which defaults to ``right``.
    """

    def __init__(
        self,
        spark: SparkSession,
        left: str,
        right: str,
        on: On,
        cross_with: str | None = None,
        skew: SkewProfile | None = None,
    ) -> None:
        self.spark = spark
        self.left = left
        self.right = right
        self.cross_with = cross_with or right
        self.on = on
        self._keys = JoinKeys.of(on)
        self._skew = skew

    def result(self, join_type: str, form: str = "api") -> DataFrame:
        """Return the full result of one join form, resolving the table names at call time."""
        return self._result(JoinForm(join_type, form), self._skew)

    def results(self, forms: Iterable[JoinForm] = FORMS) -> dict[JoinForm, DataFrame]:
        """Return the full result of each form, sampling the tables for hot keys only once."""
        left, right, _ = self._tables()
        skew = self._skew or SkewProfile.measure(left, right, self._keys)
        return {form: self._result(form, skew) for form in map(JoinForm._make, forms)}

    def summary(self, forms: Iterable[JoinForm] = FORMS) -> DataFrame:
        """Return ``n_rows``, ``n_distinct`` and ``n_padded`` for each form's full result.

        Each form runs on the inputs' per-key counts, whose products give the exact totals. The
        inputs are therefore shuffled once, and no result is shuffled to count its distinct rows.
        """
        key_counts = materialize_all(*starmap(blocks, self._tables_and_keys()))
        results = self._results_over(key_counts, forms)
        return _union_with_labels(
            {form: _summarise_join(result) for form, result in results.items()}
        )

    def previews(self) -> DataFrame:
        """Return numbered rows from both inputs and every form: 20 each, or 36 for a cross join.

        Every form runs on the full registered tables, and only its result is limited. The keyed
        forms run as one query, so they share shuffles and Spark executes identical plans only once.
        The standard cross join is previewed as a :func:`padded_cross_join`, because Spark would
        otherwise evaluate every row pair of a full join first.
        """
        if self.cross_with != self.right:
            raise ValueError(
                "all previews share their columns, so cross_with must be right"
            )
        left, right, _ = self._tables()
        column_names = get_joined_column_names(left.columns, right.columns)
        standard_cross = JoinForm("cross", "standard_sql")
        results = {
            JoinForm(self.left, "input"): left,
            JoinForm(self.right, "input"): right.select(*typed_null_columns(left), "*"),
            **self.results(form for form in FORMS if form != standard_cross),
            standard_cross: padded_cross_join(self.spark, self.left, self.right),
        }

        def limit_result(form: JoinForm) -> DataFrame:
            df = results[form].toDF(*column_names[: len(results[form].columns)])
            if form.join_type != "cross":
                return df.limit(PREVIEW_ROWS)
            # Fetching these rows separately takes one task instead of one per pair of partitions.
            return first_rows(df, CROSS_PREVIEW_ROWS)

        # Add the ordering column before the labels. Spark pushes a label that directly follows a
        # limit down into the join's stage, which makes every form's plan unique and prevents reuse.
        ordered = {
            form: df.withColumn("__order", F.monotonically_increasing_id())
            for form, df in zip(
                results, run_concurrently(self.spark, limit_result, results)
            )
        }
        df = _union_with_labels(ordered)
        row_no = F.row_number().over(
            Window.partitionBy("join_type", "form").orderBy("__order")
        )
        numbered = df.select("join_type", "form", row_no, *columns(column_names))
        return numbered.toDF("subject", "form", "row_no", *column_names)

    def equivalence(self, *, trust_hashes: bool = True) -> DataFrame:
        """Return each SQL form's ``n_rows`` and ``n_diff``, its row differences from the API form.

        Every form is fully evaluated and reduced to a digest over all of its columns. Two results
        are then compared row by row if their digests differ or ``trust_hashes`` is false.
        """
        results = self.results()
        digests = materialize(
            _union_with_labels(
                {form: multiset_digest(df) for form, df in results.items()}
            )
        )
        digest_by_form = {JoinForm(*row[:2]): row[2:] for row in digests.collect()}

        n_diff = F.lit(0).cast("long")
        for form, digest in digest_by_form.items():
            api_form = JoinForm(form.join_type, "api")
            if form != api_form and not (
                trust_hashes and digest == digest_by_form[api_form]
            ):
                deltas = bag_diff(results[form], results[api_form])
                is_form = (F.col("join_type") == form.join_type) & (
                    F.col("form") == form.form
                )
                n_diff += F.when(
                    is_form, deltas.agg(total(F.abs("delta"))).scalar()
                ).otherwise(0)
        sql_forms = digests.filter(F.col("form") != "api")
        return sql_forms.select("join_type", "form", "n_rows", n_diff.alias("n_diff"))

    def _tables(self) -> list[DataFrame]:
        return [
            self.spark.table(name) for name in (self.left, self.right, self.cross_with)
        ]

    def _tables_and_keys(self) -> Iterable[tuple[DataFrame, tuple[str, ...]]]:
        return zip(self._tables(), (self._keys.left, self._keys.right, ()))

    def _result(self, form: JoinForm, skew: SkewProfile | None) -> DataFrame:
        spark = self.spark
        kind = JoinKind.from_api(form.join_type)
        right, on = (
            (self.cross_with, None) if kind is JoinKind.CROSS else (self.right, self.on)
        )
        if form.form == "api":
            return join(
                spark.table(self.left),
                spark.table(right),
                on,
                form.join_type,
                skew=skew,
            )
        if form.form == "sql":
            return sql_join(spark, self.left, kind.keywords, right, on, skew=skew)
        if form.form == "standard_sql":
            return standard_join(spark, self.left, form.join_type, right, on, skew=skew)
        raise ValueError(
            f"unknown form {form.form!r}; expected api, sql or standard_sql"
        )

    def _results_over(
        self, tables: Sequence[DataFrame], forms: Iterable[JoinForm]
    ) -> dict[JoinForm, DataFrame]:
        """Run the forms on three substitute tables, which are assumed to have no hot keys."""
        left, right, cross_with = map(temporary_view, tables)
        with left as left_view, right as right_view, cross_with as cross_view:
            return JoinCatalog(
                self.spark, left_view, right_view, self.on, cross_view, NO_SKEW
            ).results(forms)


def _union_with_labels(tables: dict[JoinForm, DataFrame]) -> DataFrame:
    """Union the tables, prepending ``join_type`` and ``form`` columns to each."""
    labelled = [
        table.selectExpr(f"'{join_type}' AS join_type", f"'{form}' AS form", "*")
        for (join_type, form), table in tables.items()
    ]
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), labelled
    )


def _summarise_join(joined: DataFrame) -> DataFrame:
    """Compute a join's total, distinct and null-padded row counts from joined :func:`blocks`."""
    n_rows = joined_row_count(joined, "n_rows")
    n_distinct = joined_row_count(joined, "n_distinct")
    if "is_filled" in joined.columns:
        is_filled = F.col("is_filled")
        is_padded = F.lit(False)
    else:
        is_filled = F.expr("coalesce(left_is_filled, right_is_filled)")
        is_padded = F.expr("left_n_rows IS NULL OR right_n_rows IS NULL")
    has_all_null_row = (F.count_if(is_filled.isNull()) > 0).cast("long")
    return joined.agg(
        total(n_rows).alias("n_rows"),
        (total(F.when(is_filled, n_distinct)) + has_all_null_row).alias("n_distinct"),
        total(F.when(is_padded, n_rows)).alias("n_padded"),
    )

"""Idempotent, join-based updates to stored tables."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mortise.functions.columns import (
    all_not_null,
    column,
    columns,
    get_joined_column_names,
)
from mortise.operators.compare import bag_diff
from mortise.operators.counting import count_by
from mortise.operators.joins import aliased_join, join
from mortise.plans.keys import JoinKeys, On
from mortise.plans.sizing import fits_broadcast
from mortise.sinks.folders import Folder
from mortise.sinks.scratch import materialize, materialize_if_large, scratch_scope
from mortise.sinks.stored import StoredTable, create_table_if_absent

UPSERT, DELETE = "upsert", "delete"


@scratch_scope()
def append_missing(table: StoredTable, delivery: DataFrame, **stamps: Column) -> None:
    """Deduplicate ``delivery`` and append the rows that are not already in the table.

    Rows are compared on the columns of ``delivery`` using null-safe equality. ``stamps`` supplies
    values for the table's remaining columns.
    """
    existing_df = table.read() if table.exists() else delivery.limit(0)
    counts_df = count_by(
        {"__held": existing_df, "__delivered": delivery}, delivery.columns
    )
    missing_df = counts_df.filter(F.col("__held") == 0).select(
        *columns(delivery.columns)
    )
    table.append(missing_df.withColumns(stamps))


@scratch_scope()
def refresh_left_join(
    table: StoredTable,
    left: DataFrame,
    before: DataFrame,
    after: DataFrame,
    on: On,
    **stamps: Column,
) -> None:
    """Incrementally refresh a stored left join whose right side went from ``before`` to ``after``.

    Only keys whose right-side rows changed are rejoined with ``left`` and rewritten. ``stamps``
    supplies values for the table's remaining columns in the rewritten rows.
    """
    keys = JoinKeys.of(on)
    diff_df = bag_diff(after.select(*columns(before.columns)), before)
    changed_keys = materialize(
        diff_df.select(*columns(keys.right)).filter(all_not_null(keys.right)).distinct()
    )
    # Pair each changed key with its new rows, or with one null-padded row if all were deleted.
    right_updates = aliased_join(
        {"key": changed_keys, "new": after}, keys.right, "left"
    )
    key_aliases = [f"__key_{index}" for index in range(len(keys.right))]
    right_updates = materialize_if_large(
        right_updates.toDF(*key_aliases, *after.columns)
    )
    if fits_broadcast(changed_keys) and not fits_broadcast(right_updates):
        left = join(left, changed_keys, on, "semi")
    output_columns = get_joined_column_names(left.columns, after.columns)
    rejoined_df = aliased_join(
        {"l": left, "r": right_updates}, dict(zip(keys.left, key_aliases))
    )
    upsert_key = [output_columns[left.columns.index(name)] for name in keys.left]
    table.replace_keys(
        rejoined_df.drop(*key_aliases).toDF(*output_columns).withColumns(stamps),
        upsert_key,
    )


@dataclass(frozen=True)
class ChangeLayout:
    """The key, operation and version columns of a change data capture (CDC) table.

    For upserts, the remaining columns hold the full new row. For each ``key``, the change with the
    highest ``version`` takes precedence.
    """

    key: str
    operation: str
    version: tuple[str, ...]

    def is_usable(self) -> Column:
        """Return a predicate matching changes with a non-null key and a supported operation."""
        is_valid_operation = (
            column(self.operation).isin(UPSERT, DELETE).eqNullSafe(True)
        )
        return is_valid_operation & column(self.key).isNotNull()


class MergedTable:
    """A stored table with a unique key that accepts out-of-order upserts and deletes.

    Each row stores the version of the change that produced it, and deleted keys are retained as
    tombstones, so a late or replayed change cannot overwrite a newer one.
    """

    def __init__(
        self,
        folder: Folder,
        initial: DataFrame,
        changes_template: DataFrame,
        layout: ChangeLayout,
    ) -> None:
        """Open the table in ``folder``, creating it from ``initial`` if it does not exist."""
        self._names = initial.columns
        self._layout = layout
        version_type = (
            changes_template.select(self._version()).schema[0].dataType.toNullable()
        )
        initial_metadata = {
            "__version": F.lit(None).cast(version_type),
            "__deleted": F.lit(False),
        }
        self._rows = create_table_if_absent(
            initial.withColumns(initial_metadata), folder / "table"
        )
        self.set_aside = StoredTable(folder / "set_aside", changes_template.schema)

    def read(self) -> DataFrame:
        """Return the current rows, excluding tombstones."""
        return (
            self._rows.read().filter(~F.col("__deleted")).select(*columns(self._names))
        )

    @scratch_scope()
    def merge(self, changes: DataFrame) -> None:
        """Merge a batch of changes.

        Changes with a null key or an unsupported operation are quarantined in ``set_aside``.
        """
        key = self._layout.key
        operation = column(self._layout.operation)
        is_valid = self._layout.is_usable()
        append_missing(self.set_aside, changes.filter(~is_valid))

        new_row = F.struct(
            *columns(self._names),
            self._version().alias("__version"),
            (operation == DELETE).alias("__deleted"),
        )
        latest_changes = (
            changes.filter(is_valid)
            .groupBy(column(key))
            .agg(F.max_by(new_row, self._version()).alias("__row"))
            .select("__row.*")
        )
        current_versions = self._rows.read().select(
            column(key), F.col("__version").alias("__held")
        )
        is_newer = F.col("__held").isNull() | (F.col("__version") > F.col("__held"))
        joined_df = latest_changes.join(
            current_versions.filter(F.col("__held").isNotNull()), key, "left"
        )
        self._rows.replace_keys(joined_df.filter(is_newer).drop("__held"), key)

    def _version(self) -> Column:
        return F.struct(*columns(self._layout.version))

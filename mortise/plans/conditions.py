"""Extract equi-join keys from a join condition expression."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

from py4j.java_gateway import JavaObject
from pyspark.sql import Column, DataFrame

from mortise.plans.keys import JoinKeys


@dataclass(frozen=True)
class JoinCondition:
    """A join condition resolved by Spark's analyzer, so it is independent of table aliases.

    ``keys`` holds the equi-join keys, if any, and ``tests_more`` indicates that there are
    additional predicates. ``reads`` lists the left and right columns the condition references.
    """

    left: DataFrame
    right: DataFrame
    test: Column
    keys: JoinKeys | None
    tests_more: bool
    reads: tuple[list[str], list[str]]

    @classmethod
    def of(cls, left: DataFrame, right: DataFrame, condition: Column) -> JoinCondition:
        spark = left.sparkSession
        classic = spark._jvm.org.apache.spark.sql.classic
        plan = left.join(right, condition)._jdf.queryExecution().analyzed()
        if plan.nodeName() != "Join" or not all(map(_has_unique_names, (left, right))):
            return cls(left, right, condition, None, True, ([], []))
        predicate = plan.condition().get()
        sides = (plan.left(), plan.right())
        left_names, right_names = (
            {_id(c): c.name() for c in _iter_scala_seq(s.output())} for s in sides
        )

        equality_ids = [
            _get_equality_column_ids(conjunct)
            for conjunct in _split_conjuncts(predicate)
        ]
        key_pairs = [
            (left_names[left_id], right_names[right_id])
            for id_pair in filter(None, equality_ids)
            for left_id, right_id in (id_pair, id_pair[::-1])
            if left_id in left_names and right_id in right_names
        ]
        referenced_ids = set(map(_id, _iter_scala_seq(predicate.references().toSeq())))
        return cls(
            *(
                DataFrame(classic.Dataset.ofRows(spark._jsparkSession, s), spark)
                for s in sides
            ),
            test=Column(classic.ExpressionUtils.column(predicate)),
            keys=JoinKeys(*zip(*key_pairs)) if key_pairs else None,
            tests_more=len(key_pairs) < len(equality_ids),
            reads=tuple(
                [names[i] for i in names if i in referenced_ids]
                for names in (left_names, right_names)
            ),
        )


def _split_conjuncts(expression: JavaObject) -> list[JavaObject]:
    if expression.nodeName() != "And":
        return [expression]
    return _split_conjuncts(expression.left()) + _split_conjuncts(expression.right())


def _get_equality_column_ids(predicate: JavaObject) -> tuple[int, ...] | None:
    """Return both columns' expression IDs for a ``column = column`` predicate, else ``None``."""
    operands = list(_iter_scala_seq(predicate.children()))
    node_names = [node.nodeName() for node in (predicate, *operands)]
    return (
        tuple(map(_id, operands))
        if node_names == ["EqualTo", *["AttributeReference"] * 2]
        else None
    )


def _has_unique_names(table: DataFrame) -> bool:
    return len({name.lower() for name in table.columns}) == len(table.columns)


def _id(attribute: JavaObject) -> int:
    return attribute.exprId().id()


def _iter_scala_seq(sequence: JavaObject) -> Iterator[JavaObject]:
    return map(sequence.apply, range(sequence.size()))

"""Exact, load-balanced Apache Spark joins for large, skewed and dirty tables."""

from mortise.operators.as_of import as_of_join
from mortise.operators.catalog import JoinCatalog
from mortise.operators.compare import bag_diff
from mortise.operators.interval import interval_join
from mortise.operators.joins import aliased_join, join
from mortise.operators.lookups import lookup
from mortise.operators.sql_joins import sql_join, standard_join
from mortise.sinks.preview import preview
from mortise.sinks.scratch import scratch_scope
from mortise.sources.scripts import run_sql
from mortise.sources.tables import SchemaViolation, conform, from_rows
from mortise.sources.views import publish

__all__ = [
    "JoinCatalog",
    "SchemaViolation",
    "aliased_join",
    "as_of_join",
    "bag_diff",
    "conform",
    "from_rows",
    "interval_join",
    "join",
    "lookup",
    "preview",
    "publish",
    "run_sql",
    "scratch_scope",
    "sql_join",
    "standard_join",
]

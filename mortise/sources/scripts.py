"""Run user-supplied SQL scripts against named DataFrames."""

from __future__ import annotations

import re
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from mortise.session import scoped_settings
from mortise.sinks.folders import Folder
from mortise.sinks.stored import overwrite_table
from mortise.sources.views import publish

# The first five alternatives match string literals, quoted identifiers and block comments, inside
# which ";" and "--" have no special meaning.
_SQL_TOKEN_PATTERN = re.compile(
    r"""(
        (?<!\w)[rR](?:'[^']*'|"[^"]*")
      | '(?:[^'\\]|\\.)*'
      | "(?:[^"\\]|\\.)*"
      | `[^`]*`
      | /\*.*?\*/
      | --[^\r\n]*
      | ;
    )""",
    re.VERBOSE | re.DOTALL,
)


def run_sql(
    spark: SparkSession, script: str, tables: Mapping[str, DataFrame]
) -> DataFrame:
    """Register ``tables`` as temp views, run the statements in order and return the last result.

    SQL joins are passed to Spark unchanged, so only adaptive query execution (AQE) handles skew.
    """
    statements = split_statements(script)
    if not statements:
        raise ValueError("the SQL text holds no statement")
    publish(**tables)
    return [spark.sql(statement) for statement in statements][-1]


def store_sql(
    folder: Folder, script: str, tables: Mapping[str, DataFrame]
) -> DataFrame:
    """Overwrite the stored table in ``folder`` with the result of :func:`run_sql` and read it back.

    Skew join optimization is forced, even if it adds a shuffle for a downstream join.
    """
    with scoped_settings(
        folder.spark, {"spark.sql.adaptive.forceOptimizeSkewedJoin": "true"}
    ):
        return overwrite_table(run_sql(folder.spark, script, tables), folder).read()


def split_statements(script: str) -> list[str]:
    """Split a SQL script on semicolons, dropping ``--`` comments and empty statements."""
    statements = [[]]
    for token in _SQL_TOKEN_PATTERN.split(script):
        if token == ";":
            statements.append([])
        elif not token.startswith("--"):
            statements[-1].append(token)
    return [
        "".join(tokens).strip()
        for tokens in statements
        if any(token.strip() and not token.startswith("/*") for token in tokens)
    ]

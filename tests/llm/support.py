"""Synthetic documents for testing the corpus operators."""

from __future__ import annotations

import random
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import table

_SYLLABLES = "ka lo mi ren tu vas é ño zi por dü an".split()
# Names that the operators use for output or intermediate columns.
CLASHING_NAMES = (
    "id label score shard sender receiver fingerprint component_id bucket cell rank vector kept "
    "removed pii matches leaked_items n_tokens token_ids decoded toxic_spans part stretch count"
).split()


def random_text(n_words: int, seed: int) -> str:
    """Generate a text of random words, deterministic for a given seed."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words)
    )


def documents(spark: SparkSession, texts: Sequence[str | None | tuple]) -> DataFrame:
    """Create a documents DataFrame, using each index as the ID unless given ``(doc_id, text)``."""
    rows = [
        text if isinstance(text, tuple) else (n, text) for n, text in enumerate(texts)
    ]
    return table(spark, rows, "doc_id BIGINT, text STRING")


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: F.lit("extra") for name in CLASHING_NAMES})

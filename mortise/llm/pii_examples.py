"""Synthetic training examples for the PII model, for corpora without annotations.

Corpus excerpts are labelled with the regex patterns. One randomly generated item is then injected
into each: PII in a format that the patterns miss, or a hard negative that only resembles PII.
"""

from __future__ import annotations

import random
import re
import string
from collections.abc import Sequence
from itertools import cycle, islice

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mortise.functions.columns import column
from mortise.llm.arrays import to_struct_array
from mortise.llm.pii_patterns import KINDS, Span, luhn_remainder, find_pattern_spans
from mortise.llm.tasks import make_block_udf, bounded_sample, valid_utf8_text
from mortise.sinks.scratch import materialize, release

Example = tuple[str, list[Span]]

# Placeholders: # is a digit, N a digit from 2 to 9, I the first digit of a card, B a number up to
# 255, D a day or month, Y a year, W a word, T a top-level domain and H a hex string.
_PII_TEMPLATES = {
    "email": (
        "W@W.T|W.W@W.T|W.##@W#.W.T|W at W dot T|W.W at W dot T|W dot W at W dot T|W## at W dot T"
        "|W [at] W [dot] T|W.W [at] W [dot] T|W (at) W (dot) T|W[at]W[dot]T|W(at)W.T|W [at] W.T"
        "|W @ W.T|W.W @ W.T|W @ W . T"
    ),
    "ip": "B.B.B.B|B[.]B[.]B[.]B|B.B.B[.]B|B dot B dot B dot B|B(.)B(.)B(.)B",
    "card": (
        "I###############|I### #### #### ####|I###-####-####-####|I###.####.####.####"
        "|I###/####/####/####|I###_####_####_####|3### ###### #####|3###.######.#####"
    ),
    "phone": (
        "+# (N##) N##-####|+N# ## #### ####|+N##########"
        "|(N##) N##-####|(N##)N##-####|(N##) N## ####"
        "|N##-N##-####|N##.N##.####|N## N## ####|1-N##-N##-####|0N# #### ####|0N### ######"
        "|0N ## ## ## ##|0N.##.##.##.##|0N#/#######|00N# ## #### ####|+(N#) ### ### ###"
    ),
}
_HARD_NEGATIVE_TEMPLATES = (
    "Y-D-D|D/D/Y|D.D.Y|D:D:D|Y-D-D D:D|Y|Y-Y|(Y)|(Y) ##-##|Y, Y, Y"
    "|#.#.#|#.##.####|v#.#.##|N##.N##.9##.9##"
    "|$N,###.##|N,###,###|N ### ###|N###.##|#.#####|-N#.####, N#.####|N####|N######|N#######"
    "|1############|978-#-##-######-#|10.####/W.Y.###"
    "|N##-N##|N## N##|N###-####|N###x####|N####-####"
    "|# # # # # # # # # #|N# N# N# N# N# N#|B, B, B, B|B B B B|N### N### N###|N## + N## = ####"
    '|H|W=H|W = "H"|H-H-H-H|@W|W @W|W @ W|W @ $N#.##|W dot W|W at W|W at W. W|W.T/W/#####|W.W.T'
)
# Keywords that typically precede each PII kind. The None entry is for hard negatives.
_CONTEXT_KEYWORDS = {
    "email": "email mail contact to from",
    "ip": "ip host server address from",
    "card": "card visa mastercard number",
    "phone": "phone tel call mobile fax at on",
    None: "order invoice version page isbn total date id number at on from to",
}
_TOP_LEVEL_DOMAINS = "com org net edu io de fr es uk".split()
_EXCERPT_RADIUS = 40
# Two adjacent entities can parse as one long number, which makes the patterns miss both.
_ADJACENT_ENTITY_RATE = 0.2


def generate_synthetic_examples(
    documents: DataFrame, count: int, *, id_col: str = "doc_id", text_col: str = "text"
) -> list[Example]:
    """Generate ``count`` short texts with PII spans from excerpts of up to ``count`` documents."""

    def extract_excerpts(texts: pa.Array) -> pa.StructArray:
        return to_struct_array(
            excerpt=pa.array(map(_extract_excerpt, texts.to_pylist()), pa.string())
        )

    texts_df = documents.select(
        column(id_col).alias("id"), valid_utf8_text(text_col).alias("text")
    )
    excerpt = make_block_udf(extract_excerpts, "excerpt string")(F.col("text"))[
        "excerpt"
    ]
    sample_df = materialize(bounded_sample(texts_df, count, "id", "text"))
    excerpts = sample_df.select(excerpt).toArrow()[0].to_pylist()
    release(sample_df)
    return inject_pii(sorted(excerpts), count)


def inject_pii(excerpts: Sequence[str], count: int, seed: int = 0) -> list[Example]:
    """Cycle through the excerpts to build ``count`` examples, half of them with a hard negative."""
    rng = random.Random(seed)
    kinds = cycle([label for kind in KINDS for label in (kind, None)])
    base_texts = islice(cycle([*excerpts, ""]), count)
    return [
        _generate_example(excerpt, kind, rng)
        for excerpt, kind in zip(base_texts, kinds)
    ]


def _extract_excerpt(text: str) -> str:
    """Return a few whole words around the first digit or at sign, falling back to the midpoint."""
    match = re.search("[0-9@]", text)
    centre = match.start() if match else len(text) // 2
    start = max(centre - _EXCERPT_RADIUS, 0)
    end = centre + _EXCERPT_RADIUS
    words = text[start:end].split(" ")
    return " ".join(words[start > 0 : len(words) - (end < len(text))])


def _generate_example(excerpt: str, kind: str | None, rng: random.Random) -> Example:
    excerpt = excerpt or _fill_template(rng.choice(["", "W W W W", "W, W. W W"]), rng)
    spans = find_pattern_spans(excerpt)
    boundaries = [
        0,
        len(excerpt),
        *(space.start() for space in re.finditer(" ", excerpt)),
    ]
    insert_at = rng.choice(
        [i for i in boundaries if not any(s.start < i < s.end for s in spans)]
    )

    keyword = rng.choice(_CONTEXT_KEYWORDS[kind].split())
    text = excerpt[:insert_at] + rng.choice(
        [" ", " ", "\n", f" {keyword} ", f" {keyword}: "]
    )
    has_adjacent_entity = kind is not None and rng.random() < _ADJACENT_ENTITY_RATE
    injected = []
    for entity_kind in [kind, rng.choice(KINDS)] if has_adjacent_entity else [kind]:
        entity = _generate_entity(entity_kind, rng)
        injected += (
            [Span(entity_kind, len(text), len(text + entity))] if entity_kind else []
        )
        text += f"{entity} "
    text = (
        text[:-1]
        + rng.choice(["", "", ".", ",", ";"])
        + " " * (insert_at == 0)
        + excerpt[insert_at:]
    )

    shift = len(text) - len(excerpt)
    shifted = [
        s if s.start < insert_at else Span(s.kind, s.start + shift, s.end + shift)
        for s in spans
    ]
    return text, shifted + injected


def _generate_entity(kind: str | None, rng: random.Random) -> str:
    entity = _fill_template(
        rng.choice(_PII_TEMPLATES.get(kind, _HARD_NEGATIVE_TEMPLATES).split("|")), rng
    )
    if kind == "card":
        return entity[:-1] + str(
            -luhn_remainder(re.sub(r"\D", "", entity[:-1] + "0")) % 10
        )
    return entity


def _fill_template(template: str, rng: random.Random) -> str:
    def random_string(alphabet: str, min_length: int, max_length: int) -> str:
        return "".join(rng.choices(alphabet, k=rng.randint(min_length, max_length)))

    generators = {
        "#": lambda: rng.randint(0, 9),
        "N": lambda: rng.randint(2, 9),
        "I": lambda: rng.randint(4, 6),
        "B": lambda: rng.randint(0, rng.choice([9, 99, 255])),
        "D": lambda: f"{rng.randint(1, 12):02}",
        "Y": lambda: rng.randint(1900, 2040),
        "W": lambda: random_string(string.ascii_lowercase, 3, 9),
        "T": lambda: rng.choice(_TOP_LEVEL_DOMAINS),
        "H": lambda: random_string("0123456789abcdef", 8, 32),
    }
    return "".join(
        str(generators[char]()) if char in generators else char for char in template
    )

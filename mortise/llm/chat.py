"""Render conversations for fine-tuning, with a loss mask aligned by token offsets.

Each conversation is rendered in full and tokenized once. Each token's character span is then
matched, by binary search, against the sorted spans of the turns to train on. Template markers are
single tokens, so no token straddles a turn boundary, and escaping prevents marker injection.
"""

from __future__ import annotations

import json
import re
from collections.abc import Collection, Iterable, Iterator, Sequence
from dataclasses import dataclass, replace
from functools import partial
from itertools import groupby
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import AddedToken, Tokenizer

from mortise.functions.columns import column, total
from mortise.llm.arrays import to_list_array, find_true_runs
from mortise.llm.tasks import Batches, arrow_schema, iter_rows, valid_utf8_text
from mortise.llm.token_offsets import make_offset_encoder, text_start_offsets
from mortise.operators.joins import join
from mortise.plans.sizing import shuffle_partitions
from mortise.sinks.scratch import materialize

Turn = tuple[str, str]

_SCHEMA = (
    "conv_id long, part long, is_whole boolean, text string, token_ids array<int>, "
    "token_starts array<int>, token_ends array<int>, loss_mask array<boolean>"
)
_BATCH_CHARACTERS = 1 << 21
_NO_SPAN = np.iinfo(np.int64).max
# Range partitioning collects a sample of the keys to the driver, so keys use only a text prefix.
_RANGE_KEY_CHARACTERS = 64


@dataclass(frozen=True)
class ChatTemplate:
    r"""Renders each turn as ``<turn>role<text>content</turn>``.

    Roles and texts are escaped by doubling backslashes and inserting a backslash after the first
    character of every marker and ``reserved`` string: ``</turn>`` becomes ``<\/turn>``.
    """

    turn_start: str = "<turn>"
    text_start: str = "<text>"
    turn_end: str = "</turn>"
    reserved: tuple[str, ...] = ()

    def __post_init__(self) -> None:
        controls = (*self.markers, *self.reserved)
        if any(len(control) < 2 or "\\" in control for control in controls):
            raise ValueError(
                "control strings need two characters or more, and no backslash"
            )
        # Otherwise a text suffix followed by a marker prefix could form a control string.
        if any(control[0] in other[1:] for control in controls for other in controls):
            raise ValueError(
                "the first character of a control string must not occur later in one"
            )

    @property
    def markers(self) -> tuple[str, str, str]:
        return self.turn_start, self.text_start, self.turn_end

    def escape(self, text: str) -> str:
        text = text.replace("\\", "\\\\")
        for control in (*self.markers, *self.reserved):
            if control in text:
                text = text.replace(control, f"{control[0]}\\{control[1:]}")
        return text

    def unescape(self, text: str) -> str:
        return re.sub(r"\\(.)", r"\1", text, flags=re.DOTALL) if "\\" in text else text

    def render(self, turns: Iterable[Turn]) -> tuple[str, np.ndarray]:
        """Return the rendered conversation and the (start, end) span of each turn's content."""
        parts = []
        for role, text in turns:
            header = self.turn_start + self.escape(role) + self.text_start
            parts += [header, self.escape(text), self.turn_end]
        ends = np.cumsum([len(part) for part in parts], dtype=np.int64)
        return "".join(parts), ends.reshape(-1, 3)[:, :2]

    def parse(self, rendered: str) -> list[Turn]:
        """Parse a rendered conversation into turns. This is the inverse of :meth:`render`."""
        turns = (
            turn.removesuffix(self.turn_end)
            for turn in rendered.split(self.turn_start)[1:]
        )
        return [
            tuple(map(self.unescape, turn.split(self.text_start))) for turn in turns
        ]

    def masked_text(
        self,
        rendered: str,
        starts: Sequence[int],
        ends: Sequence[int],
        mask: np.ndarray,
    ) -> str:
        """Return the unescaped, concatenated text of the tokens selected by a loss mask."""
        runs = zip(*find_true_runs(np.asarray(mask, bool), np.array([0])))
        return "".join(
            self.unescape(rendered[starts[a] : ends[b - 1]]) for a, b in runs
        )


class ChatEncoder:
    """Encodes conversations with a chat template and a ``tokenizer.json`` tokenizer.

    The template's markers are added as special tokens. The loss mask covers the content of turns
    from ``trained_roles``, and also their end markers if ``train_on_end`` is set.
    """

    def __init__(
        self,
        tokenizer_path: str | Path,
        template: ChatTemplate = ChatTemplate(),
        trained_roles: Collection[str] = ("assistant",),
        train_on_end: bool = False,
    ) -> None:
        spec = json.loads(Path(tokenizer_path).read_text(encoding="utf-8"))
        # A post-processor could add tokens or trim whitespace from token offsets.
        spec |= {"post_processor": None, "truncation": None, "padding": None}
        self.tokenizer = Tokenizer.from_str(json.dumps(spec))
        markers = [
            AddedToken(marker, special=True, normalized=False)
            for marker in template.markers
        ]
        self.tokenizer.add_special_tokens(markers)
        self._encode_with_offsets = make_offset_encoder(self.tokenizer)
        special_tokens = [
            token["content"] for token in spec["added_tokens"] if token["special"]
        ]
        self.template = replace(
            template, reserved=(*template.reserved, *special_tokens)
        )
        self._trained_roles = frozenset(trained_roles)
        self._trained_tail = len(template.turn_end) if train_on_end else 0

    def encode(self, turns: Sequence[Turn]) -> dict[str, str | np.ndarray]:
        """Encode a single conversation, returning the same fields as :meth:`encode_all`."""
        row = {name: values[0] for name, values in self.encode_all([turns]).items()}
        text = row.pop("text").as_py()
        return {"text": text} | {
            name: np.asarray(scalar.values) for name, scalar in row.items()
        }

    def encode_all(
        self, conversations: Sequence[Sequence[Turn]]
    ) -> dict[str, pa.Array]:
        """Return each conversation's text, token ids, token spans in code points, and loss mask."""
        rendered = [self.template.render(turns) for turns in conversations]
        texts = pa.array([text for text, _ in rendered], pa.string())
        text_starts = text_start_offsets(texts)
        tokens = self._encode_with_offsets(texts)

        spans = np.concatenate(
            [np.zeros((0, 2), np.int64), *(turn_spans for _, turn_spans in rendered)]
        )
        spans += np.repeat(text_starts, [len(turns) for turns in conversations])[
            :, None
        ]
        is_trained = [
            role in self._trained_roles for turns in conversations for role, _ in turns
        ]
        spans = spans[np.array(is_trained, bool)] + [0, self._trained_tail]
        spans = spans[spans[:, 0] < spans[:, 1]]
        next_span = np.searchsorted(spans[:, 1], tokens.starts, side="right")

        text_starts = np.repeat(text_starts, np.diff(tokens.offsets))
        columns = {
            "token_ids": tokens.ids.astype(np.int32),
            "token_starts": (tokens.starts - text_starts).astype(np.int32),
            "token_ends": (tokens.ends - text_starts).astype(np.int32),
            "loss_mask": np.append(spans[:, 0], _NO_SPAN)[next_span] < tokens.ends,
        }
        return {"text": texts} | {
            name: to_list_array(columns[name], tokens.offsets) for name in columns
        }


def format_chats(
    turns: DataFrame,
    encoder: ChatEncoder,
    *,
    max_turns: int = 2048,
    max_characters: int = 1 << 21,
) -> DataFrame:
    """Encode rows of ``conv_id``, ``turn``, ``role`` and ``text`` into one row per conversation.

    The output has ``conv_id``, ``part``, ``is_whole`` and the fields of
    :meth:`ChatEncoder.encode_all`. A conversation is split at a turn boundary whenever a part
    reaches ``max_characters``, and one with more than ``max_turns`` rows is also spread across
    partitions. Its rows then have ``is_whole`` set to false, but concatenating them in ``part``
    order gives exactly the text, ids and mask of the full conversation. Split points may differ
    between actions on the result, but are stable across task retries.

    A null role or text is treated as empty, and long texts are never truncated or split. Rows with
    a null ``conv_id`` form one conversation. Null turns sort last, ties are broken by role and
    text, and duplicate rows are kept. Empty input gives empty output, and other columns are
    ignored.
    """
    input_df = turns.select(
        *(column(name).cast("long").alias(name) for name in ("conv_id", "turn")),
        *(valid_utf8_text(name).alias(name) for name in ("role", "text")),
    )
    sorted_df = (
        _partition_conversations(input_df, max_turns)
        .sortWithinPartitions(
            "conv_id", "stretch", F.asc_nulls_last("turn"), "role", "text"
        )
        .select("conv_id", "stretch", "role", "text")
    )
    split_parts = partial(
        _iter_parts, max_turns=max_turns, max_characters=max_characters
    )
    encode = partial(_encode_parts, encoder, arrow_schema(_SCHEMA))
    return sorted_df.mapInArrow(lambda batches: encode(split_parts(batches)), _SCHEMA)


def _partition_conversations(df: DataFrame, max_turns: int) -> DataFrame:
    """Hash-partition short conversations by ``conv_id`` and range-partition long ones.

    ``stretch`` is the range partition id, or null for short conversations. Ranges have roughly
    equal row counts, even when turn numbers are skewed or tied.
    """
    long_conv_counts = materialize(
        df.groupBy("conv_id").count().filter(F.col("count") > max_turns)
    )
    long_row_count = long_conv_counts.agg(total(F.col("count"))).first()[0]
    unsplit_df = df.withColumn("stretch", F.lit(None).cast("int"))
    if not long_row_count:
        return unsplit_df.repartition("conv_id")

    num_partitions = min(
        long_row_count // max_turns + 1, shuffle_partitions(df.sparkSession)
    )
    text_prefix = F.substring("text", 1, _RANGE_KEY_CHARACTERS)
    split_df = (
        join(df, long_conv_counts, "conv_id", "semi", null_safe=True)
        .repartitionByRange(
            num_partitions, "conv_id", F.asc_nulls_last("turn"), "role", text_prefix
        )
        .withColumn("stretch", F.spark_partition_id())
    )
    unsplit_df = join(unsplit_df, long_conv_counts, "conv_id", "anti", null_safe=True)
    return unsplit_df.repartition("conv_id").union(split_df)


def _encode_parts(
    encoder: ChatEncoder, schema: pa.Schema, parts: Iterable[tuple[dict, list[Turn]]]
) -> Batches:
    def encode_batch(buffer: list[tuple[dict, list[Turn]]]) -> pa.RecordBatch:
        metadata_rows, conversations = zip(*buffer)
        fields = {
            name: [metadata[name] for metadata in metadata_rows]
            for name in metadata_rows[0]
        }
        return pa.record_batch(fields | encoder.encode_all(conversations), schema)

    marker_chars = len("".join(encoder.template.markers))
    buffer, num_chars = [], 0
    for metadata, turns in parts:
        buffer.append((metadata, turns))
        num_chars += sum(marker_chars + len(role) + len(text) for role, text in turns)
        if num_chars >= _BATCH_CHARACTERS:
            yield encode_batch(buffer)
            buffer, num_chars = [], 0
    if buffer:
        yield encode_batch(buffer)


def _iter_parts(
    batches: Batches, max_turns: int, max_characters: int
) -> Iterator[tuple[dict, list[Turn]]]:
    """Split conversations into parts by size, yielding each part's metadata and turns."""
    for (conv_id, partition_id), rows in groupby(
        iter_rows(batches), key=lambda row: row[:2]
    ):
        part = (partition_id or 0) << 32
        is_whole = partition_id is None
        turns, num_chars = [], 0
        for _, _, role, text in rows:
            if len(turns) == max_turns or num_chars >= max_characters:
                yield {"conv_id": conv_id, "part": part, "is_whole": False}, turns
                part = part + 1
                is_whole = False
                turns = []
                num_chars = 0
            turns.append((role, text))
            num_chars += len(role) + len(text)
        yield {"conv_id": conv_id, "part": part, "is_whole": is_whole}, turns

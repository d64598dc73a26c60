"""Jobs that run each operator on a directory of tables and return a compact per-row report.

The directory contains ``documents`` (doc_id, text), ``labels`` (doc_id, quality, toxic),
``benchmark`` (item_id, text), ``embeddings`` (vec_id, embedding) and ``conversations`` (conv_id,
turn, role, text), each stored as ``NAME.parquet``. Reports replace long outputs with SHA-256
digests, so two runs can be compared without storing a second copy of the corpus.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterable
from functools import partial
from itertools import groupby, islice
from pathlib import Path

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mortise.jobs.tables import table_path
from mortise.llm import bpe
from mortise.llm.chat import ChatEncoder, ChatTemplate, format_chats
from mortise.llm.decontamination import find_contamination
from mortise.llm.learning import sample_labelled_documents
from mortise.llm.neighbours import nearest_neighbours
from mortise.llm.pii import find_pii, fit_pii
from mortise.llm.quality import fit_quality, score_quality
from mortise.llm.repeats import remove_repeats
from mortise.llm.simhash import find_near_duplicate_groups
from mortise.llm.suffixes import remove_later_copies
from mortise.llm.tasks import Batches, arrow_schema, iter_rows, spread
from mortise.llm.toxicity import fit_toxicity, score_toxicity
from mortise.sinks.scratch import materialize

TOXIC_SCORE, GOOD_QUALITY_SCORE = 0.3, 0.7
SIMHASH_SHINGLE_WORDS, SIMHASH_DISTANCE = 3, 2
CORPUS_TOKENIZER = "word_bpe_49k.json"
CHAT_TOKENIZER = "byte_bpe_50k.json"

_CHAT_REPORT_SCHEMA = (
    "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, "
    "formatted_chars long"
)
_PARSED_CHAT_SCHEMA = (
    "conv_id long, n_turns long, turns string, loss_chars long, loss string, "
    "formatted_chars long, part long, is_whole boolean"
)


def similar_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 20 neighbours by inner product of each embedding whose id is divisible by 20."""
    vectors = read_table(spark, data_dir, "embeddings")
    return nearest_neighbours(vectors, vectors.filter(F.col("vec_id") % 20 == 0), k=20)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each document after removing 35-word passages that occur more than once."""
    return remove_repeats(
        read_table(spark, data_dir, "documents"), min_words=35
    ).select(
        "doc_id",
        "n_words",
        _total_span_length("removed").alias("n_removed"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def later_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each document after removing 50-byte substrings found in earlier documents."""
    return remove_later_copies(
        read_table(spark, data_dir, "documents"), min_bytes=50
    ).select(
        "doc_id",
        "n_bytes",
        _total_span_length("removed").alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's SimHash fingerprint, and the first document of its group."""
    documents = _texts(spark, data_dir)
    groups = find_near_duplicate_groups(
        documents, SIMHASH_SHINGLE_WORDS, SIMHASH_DISTANCE
    )
    return groups.withColumn(
        "fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    )


def token_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Report each document's token count, with digests of its token ids and decoded text."""
    codec = bpe.BytePairCodec(get_tokenizer_path(CORPUS_TOKENIZER, tokenizer_dir))
    return bpe.round_trip(_texts(spark, data_dir), codec).select(
        "doc_id",
        "n_tokens",
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def formatted_chats(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Report each conversation's turns and loss text, parsed back from the formatted output."""
    return build_chat_report(
        read_table(spark, data_dir, "conversations"), tokenizer_dir
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's toxicity score and toxic spans. Training excludes held-out labels."""
    examples = sample_training_examples(
        read_table(spark, data_dir, "documents"), data_dir, "toxic"
    )
    scored_df = score_toxicity(_texts(spark, data_dir), fit_toxicity(examples))
    spans = _format_records(F.col("toxic_spans"), "start", "end").alias("toxic_spans")
    return scored_df.select(*_prediction_columns(TOXIC_SCORE), spans)


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's PII: pattern match counts by kind, and all pattern and model spans."""
    model = fit_pii(read_table(spark, data_dir, "documents"))
    pii_df = find_pii(_texts(spark, data_dir), model)
    pattern_spans = F.filter("pii", lambda span: span["by_pattern"])

    def count_matches(kind: str) -> Column:
        return F.size(F.filter(pattern_spans, lambda span: span["kind"] == kind)).cast(
            "long"
        )

    return pii_df.select(
        "doc_id",
        *(
            count_matches(kind).alias(f"n_{kind}")
            for kind in ("email", "ip", "card", "phone")
        ),
        F.sha2(_format_records(pattern_spans, "kind", "start", "end"), 256).alias(
            "base_sha256"
        ),
        _format_records(F.col("pii"), "kind", "start", "end").alias("spans"),
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the benchmark items with at least 80% five-word shingle containment per document."""
    matches_df = find_contamination(
        _texts(spark, data_dir), read_table(spark, data_dir, "benchmark")
    )
    return matches_df.select(
        "doc_id",
        (F.size("leaked_items") > 0).alias("contaminated"),
        F.size("leaked_items").cast("long").alias("n_items"),
        F.coalesce(F.array_max("leaked_items.containment"), F.lit(0.0)).alias(
            "containment"
        ),
        _format_records(F.col("leaked_items"), "item_id").alias("items"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's quality score. Training excludes held-out labels."""
    examples = sample_training_examples(
        read_table(spark, data_dir, "documents"), data_dir, "quality"
    )
    scored_df = score_quality(_texts(spark, data_dir), fit_quality(examples))
    return scored_df.select(*_prediction_columns(GOOD_QUALITY_SCORE))


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named Parquet table from ``data_dir``."""
    return spark.read.parquet(table_path(data_dir, name))


def get_tokenizer_path(name: str, tokenizer_dir: str | None = None) -> Path:
    """Return the path of a tokenizer file in ``tokenizer_dir`` (default: ``$TOKENIZER_DIR``)."""
    directory = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise ValueError(
            f"pass tokenizer_dir or set TOKENIZER_DIR to the folder that holds {name}"
        )
    return Path(directory, name)


def is_held_out() -> Column:
    """Return a predicate for the 25% of documents whose labels are held out for evaluation."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))


def sample_training_examples(
    documents: DataFrame, data_dir: str, label_col: str
) -> DataFrame:
    """Return a bounded sample of labelled documents, excluding the held-out set."""
    labels = read_table(documents.sparkSession, data_dir, "labels")
    return sample_labelled_documents(
        documents, labels.filter(~is_held_out()), label_col
    )


def build_chat_report(turns: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Format conversations, then hash the parsed turns and the text selected by the loss mask.

    Single-part conversations are hashed in the task that formats them. Only the text of multi-part
    conversations is shuffled a second time.
    """
    encoder = ChatEncoder(get_tokenizer_path(CHAT_TOKENIZER, tokenizer_dir))
    parsed_schema, report_schema = map(
        arrow_schema, (_PARSED_CHAT_SCHEMA, _CHAT_REPORT_SCHEMA)
    )
    is_whole = F.col("is_whole")

    def digest_if_whole(name: str) -> Column:
        return F.when(is_whole, F.sha2(name, 256)).otherwise(F.col(name))

    parts_df = materialize(
        format_chats(turns, encoder)
        .drop("token_ids")
        .mapInArrow(
            partial(_parse_formatted_chats, encoder.template, parsed_schema),
            _PARSED_CHAT_SCHEMA,
        )
        .withColumns({name: digest_if_whole(name) for name in ("turns", "loss")})
    )
    multipart_df = (
        parts_df.filter(~is_whole)
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "part")
        .drop("part", "is_whole")
        .mapInArrow(partial(_digest_conversations, report_schema), _CHAT_REPORT_SCHEMA)
    )
    return multipart_df.union(parts_df.filter(is_whole).drop("part", "is_whole"))


def _parse_formatted_chats(
    template: ChatTemplate, schema: pa.Schema, batches: Batches
) -> Batches:
    for batch in batches:
        rows = batch.select(["conv_id", "part", "is_whole", "text"]).to_pylist()
        token_batch = batch.select(["token_starts", "token_ends", "loss_mask"])
        for row, *token_fields in zip(rows, *token_batch.columns):
            arrays = [
                field.values.to_numpy(zero_copy_only=False) for field in token_fields
            ]
            turns = template.parse(row["text"])
            row["n_turns"], row["formatted_chars"] = len(turns), len(row["text"])
            row["turns"] = "".join(f"{role}\n{text}\n" for role, text in turns)
            row["loss"] = template.masked_text(row["text"], *arrays)
            row["loss_chars"] = len(row["loss"])
        yield pa.RecordBatch.from_pylist(rows, schema)


def _digest_conversations(schema: pa.Schema, batches: Batches) -> Batches:
    """Hash each conversation's parts incrementally to avoid loading all of it into memory."""

    def digest_parts(conv_id: int | None, parts: Iterable[tuple]) -> dict:
        turns_digest = hashlib.sha256()
        loss_digest = hashlib.sha256()
        row = {"conv_id": conv_id, "n_turns": 0, "loss_chars": 0, "formatted_chars": 0}
        for _, n_turns, turns, loss_chars, loss, formatted_chars in parts:
            turns_digest.update(turns.encode())
            loss_digest.update(loss.encode())
            row["n_turns"] += n_turns
            row["loss_chars"] += loss_chars
            row["formatted_chars"] += formatted_chars
        row["turns_sha256"], row["loss_sha256"] = (
            turns_digest.hexdigest(),
            loss_digest.hexdigest(),
        )
        return row

    digests = (
        digest_parts(*group)
        for group in groupby(iter_rows(batches), key=lambda row: row[0])
    )
    while rows := list(islice(digests, 10_000)):
        yield pa.RecordBatch.from_pylist(rows, schema)


def _texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return spread(
        read_table(spark, data_dir, "documents").select("doc_id", "text"), "doc_id"
    )


def _total_span_length(spans_col: str) -> Column:
    zero = F.lit(0).cast("long")
    return F.aggregate(
        spans_col, zero, lambda acc, span: acc + span["end"] - span["start"]
    )


def _format_records(records: Column, *fields: str) -> Column:
    """Serialise an array of structs, separating fields with colons and records with commas."""
    return F.array_join(
        F.transform(
            records, lambda record: F.concat_ws(":", *(record[name] for name in fields))
        ),
        ",",
    )


def _prediction_columns(threshold: float) -> list[Column]:
    predicted = (F.col("score") >= threshold).cast("int").alias("predicted")
    return [F.col("doc_id"), is_held_out().alias("held_out"), F.col("score"), predicted]

"""Pipeline stages that prepare a training corpus, from raw documents to token ids.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the table directory described in
:mod:`mortise.llm.jobs`, and processes the full output of the previous stage. Every stage except the
last preserves the columns of ``docs``, including extra columns of any name. Text is not truncated,
null text is treated as an empty string, and empty input produces empty output.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mortise.llm import bpe, jobs
from mortise.llm.decontamination import drop_contaminated
from mortise.llm.pii import fit_pii, redact_pii
from mortise.llm.simhash import drop_near_duplicates
from mortise.llm.tasks import temp_column_name
from mortise.llm.toxicity import drop_toxic, fit_toxicity
from mortise.sinks.scratch import materialize_result, release


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a model trained on ``labels``.

    Duplicate rows are kept or dropped together.
    """
    model = fit_toxicity(jobs.sample_training_examples(docs, sf_dir, "toxic"))
    return drop_toxic(docs, model, jobs.TOXIC_SCORE)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row with the smallest id per SimHash group, plus all rows with a null id."""
    return drop_near_duplicates(docs, jobs.SIMHASH_SHINGLE_WORDS, jobs.SIMHASH_DISTANCE)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents containing a ``benchmark`` item. Duplicates are kept or dropped together."""
    return drop_contaminated(docs, jobs.read_table(spark, sf_dir, "benchmark"))


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with its entity type, keeping all rows. Update ``n_chars`` where text changes."""
    original_text_col = temp_column_name()
    redacted_df = redact_pii(
        docs.withColumn(original_text_col, F.col("text")), fit_pii(docs)
    )
    if "n_chars" in docs.columns:
        length = F.length("text").cast(docs.schema["n_chars"].dataType)
        n_chars = F.when(F.col("text") != F.col(original_text_col), length).otherwise(
            F.col("n_chars")
        )
        redacted_df = redacted_df.withColumn("n_chars", n_chars)
    return redacted_df.drop(original_text_col)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's ``doc_id``, ``n_tokens``, packed ``token_ids`` and decoded-text SHA-256."""
    codec = bpe.BytePairCodec(jobs.get_tokenizer_path(jobs.CORPUS_TOKENIZER))
    digest = F.sha2("decoded", 256).alias("decoded_sha256")
    return bpe.round_trip(docs, codec).select("doc_id", "n_tokens", "token_ids", digest)


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("pii", redact_personal_data),
    ("bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages on ``documents``, materializing each result as Parquet for the next stage.

    A stage's input and intermediate tables are deleted as soon as its result is written.
    """
    docs = jobs.read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        previous_docs = docs
        docs = materialize_result(partial(stage, spark, docs, sf_dir))
        release(previous_docs)
    return docs

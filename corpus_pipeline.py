"""Corpus preprocessing pipeline: toxicity filtering, near-deduplication, secret redaction, mixing and tokenization.

Every stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All but the last
preserve the input columns. ``sf_dir`` is the data directory containing the ``documents`` and ``labels`` tables.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, size

from flowsift.llm import mixing, piece_codec, queries, secret_scan, simhash, topics
from flowsift.llm.batches import limit_arrow_batch_size
from flowsift.session import materialize_as_parquet
from flowsift.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out toxic documents using a model trained on the labelled subset. Null texts are scored as empty."""
    limit_arrow_batch_size(spark)
    return queries.toxicity_model(spark, docs, sf_dir).keep_clean(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate by SimHash, keeping the smallest id in each group. Null and empty texts form one group."""
    limit_arrow_batch_size(spark)
    return simhash.drop_near_duplicates(docs)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets with a placeholder and recompute ``n_chars``. No rows are dropped, and nulls are preserved."""
    return secret_scan.redact_secrets(docs).withColumn(
        "n_chars", length("text").cast("long")
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample documents for the training mix. A null source or language is treated as a distinct value."""
    text = col("text")
    return mixing.sample_documents(
        docs, queries.training_mix(topics.keyword_topic(text), topics.word_count(text))
    )


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize with SentencePiece, adding ``token_ids`` and ``n_tokens``. Null and empty texts produce no tokens."""
    limit_arrow_batch_size(spark)
    encoded_df = piece_codec.encode_documents(docs, queries.piece_model(spark))
    return encoded_df.withColumn("n_tokens", size("token_ids").cast("long"))


STAGES = [
    ("toxicity", drop_toxic),
    ("simhash_near_dedup", drop_near_duplicates),
    ("secret_scan", redact_secrets),
    ("source_mixing", mix_sources),
    ("sentencepiece_encoding", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``, materializing each result as Parquet in the shared directory."""
    docs = read_table(spark, sf_dir, "documents", spread=True)
    for name, stage in STAGES:
        docs = materialize_as_parquet(stage(spark, docs, sf_dir), f"corpus-{name}")
    return docs

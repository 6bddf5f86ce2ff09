"""Predefined jobs over the ``documents``, ``labels``, ``embeddings`` and ``pages`` tables in a data directory."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_position,
    col,
    concat_ws,
    crc32,
    lit,
    lower,
    lpad,
    sha2,
    size,
    sort_array,
    struct,
    transform,
)

from flowsift.llm import piece_codec
from flowsift.llm.batches import limit_arrow_batch_size
from flowsift.llm.embedding_dedup import near_duplicate_vectors
from flowsift.llm.mixing import Marginal, Mix, mix_documents
from flowsift.llm.piece_model import PieceModel
from flowsift.llm.secret_scan import KNOWN_FORMATS, RANDOM_KIND, scan_secrets
from flowsift.llm.simhash import near_duplicate_groups
from flowsift.llm.topics import keyword_topic, word_count
from flowsift.llm.toxicity import REJECTION_THRESHOLD, ToxicityModel, fit_toxicity
from flowsift.llm.url_filter import SiteRule, classify_urls
from flowsift.sources.tables import read_table

PIECE_MODEL_FILE = "piece_bpe_32k.model"
SITE_RULES = (
    SiteRule("block", "net"),
    SiteRule("allow", "example.net", "/en/"),
    SiteRule("block", "example.com", "/de/"),
    SiteRule("allow", "org", "/fr/"),
)


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the smallest id in its near-duplicate group."""
    limit_arrow_batch_size(spark)
    groups = near_duplicate_groups(
        read_table(spark, data_dir, "documents", spread=True)
    )
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each document's secrets as ``kind:start:end``, with counts per kind and a digest of the known-format spans.

    Spans cover the full match, so an assignment span runs from its keyword to the end of its value.
    """
    secrets = col("secrets")
    kinds = lit([*(fmt.kind for fmt in KNOWN_FORMATS), RANDOM_KIND])

    def to_sort_entry(span: Column) -> Column:
        text = concat_ws(":", span.kind, span.match_start, span.end)
        rank = array_position(kinds, span.kind)
        return struct(
            span.match_start.alias("start"), rank.alias("rank"), text.alias("text")
        )

    def format_spans(spans: Column) -> Column:
        return array_join(sort_array(transform(spans, to_sort_entry))["text"], ",")

    def count_secrets(kind: str) -> Column:
        return (
            size(F.filter(secrets, lambda span: span.kind == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    return scan_secrets(read_table(spark, data_dir, "documents", spread=True)).select(
        "doc_id",
        *(count_secrets(fmt.kind) for fmt in KNOWN_FORMATS),
        sha2(
            format_spans(F.filter(secrets, lambda span: span.kind != RANDOM_KIND)), 256
        ).alias("base_sha256"),
        format_spans(secrets).alias("spans"),
        count_secrets(RANDOM_KIND),
    )


def mixed_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's sampling probability by raking to ``training_mix``, and flag the sampled documents."""
    text = col("text")
    docs = read_table(spark, data_dir, "documents", spread=True)
    topic = keyword_topic(text).alias("topic")
    num_tokens = word_count(text).alias("n_tokens")
    return mix_documents(
        docs.select("doc_id", "source", "lang", topic, num_tokens),
        training_mix("topic", "n_tokens"),
    )


def piece_round_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode each document, returning its token count and digests of its ids and decoded text."""
    limit_arrow_batch_size(spark)
    model = piece_model(spark)
    ids = col("token_ids")
    return piece_codec.encode_documents(
        read_table(spark, data_dir, "documents", spread=True), model
    ).select(
        "doc_id",
        size(ids).cast("long").alias("n_tokens"),
        sha2(array_join(ids.cast("array<string>"), ","), 256).alias("ids_sha256"),
        sha2(piece_codec.decode(ids, model), 256).alias("decoded_sha256"),
    )


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group embeddings connected by a cosine similarity of at least 0.95, and keep the first of each group."""
    return near_duplicate_vectors(read_table(spark, data_dir, "embeddings"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for toxicity, and flag the one third of documents held out from training."""
    limit_arrow_batch_size(spark)
    docs = read_table(spark, data_dir, "documents", spread=True)
    scored = toxicity_model(spark, docs, data_dir).score(docs)
    predicted = (col("score") >= REJECTION_THRESHOLD).cast("int")
    return scored.select(
        "doc_id",
        _is_held_out().alias("held_out"),
        "score",
        predicted.alias("predicted"),
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page using ``SITE_RULES``, falling back to URL keywords when no rule matches."""
    classified = classify_urls(read_table(spark, data_dir, "pages"), SITE_RULES)
    terms = [
        array_join(f"hits.{kind}", ",").alias(f"{kind}_terms")
        for kind in ("strict", "soft")
    ]
    return classified.select("page_id", "host", "path", "rule", "verdict", *terms)


def training_mix(topic_col: Column | str, token_count_col: Column | str) -> Mix:
    """Build a mix with a 60% token budget: 50% English, large sources downweighted, rare topics slightly upweighted."""
    marginals = [
        Marginal(topic_col, exponent=0.95),
        Marginal("source", exponent=0.5),
        Marginal("lang", shares={"en": 0.5}, exponent=0.7),
    ]
    return Mix(marginals, token_count_col, budget=0.6)


def toxicity_model(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> ToxicityModel:
    """Fit a toxicity model on the labels in ``data_dir``, excluding those held out for evaluation."""
    return fit_toxicity(
        docs, read_table(spark, data_dir, "labels").filter(~_is_held_out())
    )


def piece_model(spark: SparkSession, tokenizer_dir: str | None = None) -> PieceModel:
    """Load the SentencePiece model from ``tokenizer_dir``, defaulting to the ``TOKENIZER_DIR`` environment variable."""
    return piece_codec.load_piece_model(
        spark, f"{tokenizer_dir or os.environ['TOKENIZER_DIR']}/{PIECE_MODEL_FILE}"
    )


def _is_held_out() -> Column:
    return crc32(col("doc_id").cast("string")) % 3 == 1

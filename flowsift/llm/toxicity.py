"""Toxicity scores from gradient-boosted trees over dense features, with isotonic calibration."""

import json
from dataclasses import dataclass, replace
from typing import Self

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    broadcast,
    col,
    collect_set,
    count_if,
    explode,
    explode_outer,
    greatest,
    length,
    lit,
    log,
    pmod,
    posexplode,
    sort_array,
    struct,
    when,
    xxhash64,
    zip_with,
)

from flowsift.functions.randomness import random_key
from flowsift.llm.expressions import null_to_empty
from flowsift.llm.joins import unique_column_name
from flowsift.llm.toxicity_features import MAX_TERM_REPEATS, text_features, text_terms
from flowsift.schema import SEED
from flowsift.session import materialize_as_parquet
from flowsift.sources.files import FileSystem

REJECTION_THRESHOLD = 0.7
_CALIBRATION_FOLD = 0
_EXAMPLES_PER_TASK = 50_000
_TERMS_PER_EXAMPLE = 5
# Weight of the raw score in the final score. Preserves the GBT ranking where the isotonic calibration is flat.
_RAW_SHARE = 1e-3


@dataclass(frozen=True)
class ToxicitySettings:
    """Training settings. The model is fitted on a seeded sample of at most ``max_examples`` labelled documents.

    A candidate term must be at least ``min_term_lift`` times as frequent in toxic examples as in clean ones, with a
    G-statistic of at least ``min_term_evidence``. Only the top ``max_terms`` candidates are considered.
    """

    max_examples: int = 20_000
    folds: int = 5
    min_term_lift: float = 8.0
    min_term_evidence: float = 18.0
    max_terms: int = 20_000
    trees: int = 20
    depth: int = 3
    learning_rate: float = 0.2
    seed: int = SEED


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted toxicity classifier.

    Fitting the trees requires examples of both classes. If ``trees`` is None, every text scores ``base_rate``.
    """

    base_rate: float
    lexicon: frozenset[str] = frozenset()
    trees: GBTClassificationModel | None = None
    calibration: IsotonicRegressionModel | None = None

    def score(
        self, docs: DataFrame, text_col: str = "text", score_col: str = "score"
    ) -> DataFrame:
        """Add or replace ``score_col`` with the calibrated probability that the full text is toxic.

        The score depends only on the text, so identical texts and duplicate rows get the same score. Null is treated
        as an empty string, and empty input returns an empty result. Does not shuffle.
        """
        if self.trees is None:
            return docs.withColumn(score_col, lit(self.base_rate))
        features_col, raw_col, calibrated_col = (
            unique_column_name(f"{score_col}_{step}", docs)
            for step in ("features", "raw", "calibrated")
        )
        featurized = docs.withColumn(
            features_col,
            array_to_vector(text_features(col(text_col), [self.lexicon], lit(0))),
        )
        params = {
            self.calibration.featuresCol: raw_col,
            self.calibration.predictionCol: calibrated_col,
        }
        scored = self.calibration.transform(
            _with_raw_score(featurized, self.trees, features_col, raw_col), params
        )
        blended = col(calibrated_col) + _RAW_SHARE * (
            col(raw_col) - col(calibrated_col)
        )
        return scored.withColumn(score_col, blended).drop(
            features_col, raw_col, calibrated_col
        )

    def keep_clean(
        self,
        docs: DataFrame,
        threshold: float = REJECTION_THRESHOLD,
        text_col: str = "text",
    ) -> DataFrame:
        """Return the rows that score below ``threshold``, preserving all columns."""
        score_col = unique_column_name("toxicity", docs)
        return (
            self.score(docs, text_col, score_col)
            .filter(col(score_col) < threshold)
            .drop(score_col)
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model to a new directory so it can score other corpora without refitting."""
        if self.trees is not None:
            self.trees.save(f"{path}/trees")
            self.calibration.save(f"{path}/calibration")
        metadata = {"base_rate": self.base_rate, "lexicon": sorted(self.lexicon)}
        FileSystem(spark, path).create(
            f"{path}/terms.json", json.dumps(metadata, ensure_ascii=False).encode()
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        fs = FileSystem(spark, path)
        metadata = json.loads(fs.read(f"{path}/terms.json"))
        model = cls(metadata["base_rate"], frozenset(metadata["lexicon"]))
        if not fs.exists(f"{path}/trees"):
            return model
        trees = GBTClassificationModel.load(f"{path}/trees")
        return replace(
            model,
            trees=trees,
            calibration=IsotonicRegressionModel.load(f"{path}/calibration"),
        )


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, settings: ToxicitySettings = ToxicitySettings()
) -> ToxicityModel:
    """Fit a model on the ``text`` of documents whose ``doc_id`` has a ``toxic`` label of 0 or 1.

    Features use out-of-fold lexicons to avoid target leakage, and one fold is held out for calibration. Identical texts
    are deduplicated into one example, which is toxic if any of their labels is. Null labels are ignored. If there are
    no labels, the model scores every text 0.
    """
    examples = materialize_as_parquet(
        _examples(docs, labels, settings), "toxicity-examples"
    )
    counts = examples.groupBy("fold", "toxic").agg(
        F.count("*").alias("n"), F.sum(length("text") + 1).alias("chars")
    )
    counts = counts.collect()
    num_examples = sum(row.n for row in counts)
    base_rate = sum(row.n * row.toxic for row in counts) / max(num_examples, 1)
    if len({row.toxic for row in counts if row.fold != _CALIBRATION_FOLD}) < 2:
        return ToxicityModel(base_rate)

    toxic_share = sum(row.chars * row.toxic for row in counts) / sum(
        row.chars for row in counts
    )
    *fold_lexicons, lexicon = _learn_lexicons(examples, toxic_share, settings)
    features = array_to_vector(text_features(col("text"), fold_lexicons, col("fold")))
    featurized = examples.select(
        "key",
        "fold",
        col("toxic").cast("double").alias("label"),
        features.alias("features"),
    )
    featurized = materialize_as_parquet(
        featurized.repartition(
            num_examples // _EXAMPLES_PER_TASK + 1
        ).sortWithinPartitions("key"),
        "toxicity-features",
    )

    is_holdout = col("fold") == _CALIBRATION_FOLD
    trees = GBTClassifier(
        maxIter=settings.trees,
        maxDepth=settings.depth,
        stepSize=settings.learning_rate,
        minInstancesPerNode=5,
        seed=settings.seed,
    ).fit(featurized.filter(~is_holdout))
    # Anchor points at (0, 0) and (1, 1) stabilize calibration when the holdout set is small or has only one class.
    anchors = docs.sparkSession.range(0, 2, 1, 1).selectExpr(
        "double(id) as raw", "double(id) as label"
    )
    holdout_scores = _with_raw_score(
        featurized.filter(is_holdout), trees, "features", "raw"
    ).select("raw", "label")
    calibration = IsotonicRegression(featuresCol="raw").fit(
        holdout_scores.union(anchors)
    )
    return ToxicityModel(base_rate, lexicon, trees, calibration)


def _learn_lexicons(
    examples: DataFrame, toxic_share: float, settings: ToxicitySettings
) -> list[frozenset[str]]:
    """Return one out-of-fold lexicon per fold, followed by a lexicon learned from all examples.

    ``toxic_share`` is the fraction of characters that belong to toxic examples. Each toxic example contributes only its
    top-scoring terms, so that other words in a frequently duplicated toxic text are not mistaken for abuse.
    """
    terms = examples.select(
        "key", "fold", "toxic", explode_outer(text_terms(col("text"))).alias("term")
    )
    fold_ids = range(settings.folds + 1)
    is_toxic = col("toxic") == 1

    def count_out_of_fold(label: bool) -> Column:
        return array(
            *(
                count_if((is_toxic == label) & (col("fold") != fold_id))
                for fold_id in fold_ids
            )
        )

    def score_term(toxic_count: Column, clean_count: Column) -> Column:
        classes = ((toxic_count, toxic_share), (clean_count, 1 - toxic_share))
        g_statistic = 2 * sum(
            count * log(greatest(count, lit(1)) / share / (toxic_count + clean_count))
            for count, share in classes
        )
        has_min_lift = (
            toxic_count / toxic_share
            >= settings.min_term_lift * clean_count / (1 - toxic_share)
        )
        is_predictive = has_min_lift & (g_statistic >= settings.min_term_evidence)
        return when(
            toxic_count > MAX_TERM_REPEATS,
            when(is_predictive, toxic_count / (clean_count + 1)),
        )

    counts = terms.groupBy("term").agg(
        count_out_of_fold(True).alias("toxic"), count_out_of_fold(False).alias("clean")
    )
    candidates = counts.select(
        "term", zip_with("toxic", "clean", score_term).alias("strengths")
    )
    max_score = array_max("strengths")
    candidates = (
        candidates.filter(max_score.isNotNull())
        .orderBy(max_score.desc(), "term")
        .limit(settings.max_terms)
    )

    term_scores = terms.filter(is_toxic).join(broadcast(candidates), "term")
    term_scores = term_scores.select(
        "key", "fold", "term", posexplode("strengths").alias("number", "strength")
    )
    term_scores = term_scores.filter(
        col("strength").isNotNull() & (col("fold") != col("number"))
    )
    top_terms = F.slice(
        sort_array(collect_set(struct("strength", "term")), asc=False)["term"],
        1,
        _TERMS_PER_EXAMPLE,
    )
    example_terms = term_scores.groupBy("key", "number").agg(top_terms.alias("terms"))
    selected_terms = (
        example_terms.select("number", explode("terms").alias("term"))
        .distinct()
        .collect()
    )
    return [
        frozenset(row.term for row in selected_terms if row.number == fold_id)
        for fold_id in fold_ids
    ]


def _examples(
    docs: DataFrame, labels: DataFrame, settings: ToxicitySettings
) -> DataFrame:
    """Sample labelled IDs and join in their text. ``max_examples`` bounds the size of the broadcast."""
    toxic = col("toxic").cast("int")
    valid_labels = (
        labels.filter(toxic.isin(0, 1))
        .groupBy("doc_id")
        .agg(F.max(toxic).alias("toxic"))
    )
    valid_labels = valid_labels.join(docs.select("doc_id"), "doc_id", "left_semi")
    sample = valid_labels.orderBy(
        random_key("toxicity", "doc_id", seed=settings.seed)
    ).limit(settings.max_examples)
    texts = docs.select("doc_id", null_to_empty("text").alias("text")).join(
        broadcast(sample), "doc_id"
    )
    keyed = texts.withColumn("key", xxhash64("text"))
    deduplicated = keyed.groupBy("key", "text").agg(F.max("toxic").alias("toxic"))
    return deduplicated.withColumn("fold", pmod("key", lit(settings.folds)).cast("int"))


def _with_raw_score(
    df: DataFrame, trees: GBTClassificationModel, features_col: str, raw_col: str
) -> DataFrame:
    params = {
        trees.featuresCol: features_col,
        trees.probabilityCol: raw_col,
        trees.rawPredictionCol: "",
        trees.predictionCol: "",
    }
    return trees.transform(df, params).withColumn(
        raw_col, vector_to_array(col(raw_col))[1]
    )

import re
from dataclasses import replace

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, lit

from flowsift.llm import queries
from flowsift.llm.mixing import (
    Marginal,
    Mix,
    marginal_fit,
    mix_documents,
    rake,
    sample_documents,
)
from flowsift.llm.topics import keyword_topic, word_count
from tests.helpers import make_dataframe, get_executed_plan, collect_sorted_rows

TARGET_SHARES = {
    "source": {"web": 0.4, "books": 0.35, "wiki": 0.25},
    "lang": {"en": 0.6, "de": 0.4},
    "topic": {"news": 0.5, "science": 0.5},
}
MIX = Mix(
    [Marginal(name, shares) for name, shares in TARGET_SHARES.items()],
    "tokens",
    budget=0.15,
    tolerance=1e-4,
)


@pytest.fixture(scope="module")
def corpus() -> pd.DataFrame:
    """Generate a corpus skewed towards one source, with language and topic correlated with the source."""
    rng, size = np.random.default_rng(0), 40_000
    source = rng.choice(["web", "books", "wiki"], size, p=[0.7, 0.2, 0.1])
    lang = np.where(rng.random(size) < np.where(source == "web", 0.8, 0.6), "en", "de")
    topic = np.where(
        rng.random(size) < np.where(source == "wiki", 0.4, 0.6), "news", "science"
    )
    columns = {
        "source": source,
        "lang": lang,
        "topic": topic,
        "tokens": rng.integers(1, 500, size),
    }
    return pd.DataFrame({"doc_id": np.arange(size), **columns})


def test_probabilities_match_reference_raking_and_sample_meets_marginals(spark, corpus):
    expected_probs = pd.Series(1.0, corpus.index)
    for _ in range(30):
        for name, shares in TARGET_SHARES.items():
            expected_tokens = (
                (expected_probs * corpus.tokens).groupby(corpus[name]).transform("sum")
            )
            expected_probs *= (
                corpus[name].map(shares)
                * MIX.budget
                * corpus.tokens.sum()
                / expected_tokens
            )
    actual = (
        mix_documents(spark.createDataFrame(corpus), MIX).orderBy("doc_id").toPandas()
    )
    np.testing.assert_allclose(actual.probability, expected_probs, atol=1e-3)
    sample = actual[actual.sampled]
    assert sample.tokens.sum() / corpus.tokens.sum() == pytest.approx(
        MIX.budget, abs=0.01
    )
    for name, shares in TARGET_SHARES.items():
        assert (
            sample.groupby(name).tokens.sum() / sample.tokens.sum()
        ).to_dict() == pytest.approx(shares, abs=0.025)


def test_distributed_raking_matches_single_task_raking(spark, corpus):
    docs_df = spark.createDataFrame(corpus[:2000])
    mix = replace(MIX, max_sweeps=1)
    single_task, distributed = (
        collect_sorted_rows(rake(docs_df, mix, limit), "values", "probability")
        for limit in (1000, 0)
    )
    assert [row[1] for row in distributed] == pytest.approx(
        [row[1] for row in single_task]
    )


def test_handles_rare_null_missing_and_excluded_values(spark):
    rows = [
        (1, "rare", 10),
        (2, "big", 500),
        (2, "big", 500),
        (3, None, 990),
        (4, "big", None),
    ]
    rows += [(5, "banned", 0), (6, "banned", 2000)]
    docs_df = spark.createDataFrame(rows, "doc_id long, source string, tokens long")
    docs_df = docs_df.withColumns(
        {name: lit("mine") for name in ("cell", "chance", "probability", "values")}
    )
    mix = Mix(
        [Marginal("source", {"rare": 0.2, "big": 0.2, "absent": 0.2, "banned": 0.0})],
        "tokens",
        budget=0.25,
    )
    mixed_df = mix_documents(docs_df, mix)
    probabilities = [
        row[1] for row in collect_sorted_rows(mixed_df, "doc_id", "probability")
    ]
    assert probabilities == pytest.approx([1, 0.25, 0.25, 500 / 990, 0.25, 0, 0])
    sample_df = sample_documents(docs_df.repartition(3), mix)
    assert sample_df.columns == docs_df.columns and {
        row.probability for row in sample_df.collect()
    } == {"mine"}
    assert collect_sorted_rows(sample_df, "doc_id") == collect_sorted_rows(
        mixed_df.where("sampled"), "doc_id"
    )


def test_marginal_fit_reports_values_below_target(spark):
    docs_df = make_dataframe(
        spark, source=["big", "rare", "void", None], tokens=[1000, 10, 0, 990]
    )
    fit_df = marginal_fit(
        rake(
            docs_df,
            Mix([Marginal("source", {"big": 0.3, "rare": 0.2})], "tokens", budget=0.5),
        )
    )
    actual = {
        row.value: (row.tokens, round(row.wanted_tokens), round(row.expected_tokens))
        for row in fit_df.collect()
    }
    assert actual == {
        "big": (1000, 300, 300),
        "rare": (10, 200, 10),
        "void": (0, 0, 0),
        None: (990, 500, 500),
    }


def test_empty_input_returns_empty_result(spark, corpus):
    empty_df = spark.createDataFrame(corpus).limit(0)
    assert (
        mix_documents(empty_df, MIX).count()
        == marginal_fit(rake(empty_df, MIX)).count()
        == 0
    )


def test_topics_and_word_counts(spark):
    texts = [
        None,
        "",
        "The COURT's license; a server.",
        "price\ttheorem",
        "word " * 100_000 + "vaccine",
    ]
    actual = (
        make_dataframe(spark, text=texts)
        .select(keyword_topic(col("text")), word_count(col("text")))
        .collect()
    )
    assert actual == [
        ("general", 0),
        ("general", 0),
        ("legal", 5),
        ("commerce", 2),
        ("health", 100_001),
    ]


def test_job_meets_target_language_share_without_python_udfs(spark, typical_dir):
    mixed_df = queries.mixed_sample(spark, typical_dir)
    assert not re.search("Python|Arrow", get_executed_plan(mixed_df))
    actual = mixed_df.toPandas()
    expected_tokens = actual.n_tokens * actual.probability
    assert actual.doc_id.is_unique and len(actual) == 1000
    assert expected_tokens.sum() / actual.n_tokens.sum() == pytest.approx(0.6, abs=0.01)
    assert expected_tokens[
        actual.lang == "en"
    ].sum() / expected_tokens.sum() == pytest.approx(0.5, abs=0.01)

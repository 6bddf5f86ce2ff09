"""The toxic text and credentials injected in these tests are synthetic."""

import pandas as pd

import corpus_pipeline
from tests.helpers import load
from tests.llm.helpers import generate_text

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def test_each_stage_transforms_previous_stage_output(spark, typical_dir, tmp_path):
    long_text = generate_text(5000, 1)
    injected_docs = {
        -1: f"{generate_text(40, 2)} you stupid worthless idiot {generate_text(40, 3)}",
        -3: long_text,
        -2: long_text.upper() + " more",
        -4: f"{generate_text(50, 4)} password=Zx81kQ02mmPa77 end",
        -6: None,
        -5: "",
    }
    rows = [
        (doc_id, text, None, None, text and len(text) or None)
        for doc_id, text in injected_docs.items()
    ]
    docs_df = spark.read.parquet(f"{typical_dir}/documents.parquet")
    docs_df = docs_df.union(spark.createDataFrame(rows, docs_df.schema))
    results = []
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.columns == COLUMNS
        stage(spark, docs_df, typical_dir).write.parquet(f"{tmp_path}/{name}")
        docs_df = spark.read.parquet(f"{tmp_path}/{name}")
        results.append(docs_df.toPandas().set_index("doc_id"))
    filtered, deduplicated, redacted, mixed, encoded = results

    labels = load(typical_dir, "labels")
    retention_rate = (
        pd.Series(labels.index.isin(filtered.index))
        .groupby(labels.toxic.to_numpy())
        .mean()
    )
    assert (
        retention_rate[0] >= 0.99
        and retention_rate[1] <= 0.1
        and set(injected_docs) - set(filtered.index) == {-1}
    )
    assert deduplicated.text.is_unique and set(injected_docs) & set(
        deduplicated.index
    ) == {-3, -4, -6}
    assert set(deduplicated.index) == set(redacted.index) < set(filtered.index)
    assert redacted.text[-4].endswith("password=[SECRET] end") and redacted.n_chars[
        -4
    ] == len(redacted.text[-4])
    assert redacted.text[-3] == long_text and redacted.text[-6] is None
    assert (
        set(encoded.index) == set(mixed.index) < set(redacted.index)
        and 0.5 < len(mixed) / len(redacted) < 0.7
    )
    assert (
        encoded.token_ids.map(len) == encoded.n_tokens
    ).all() and encoded.n_tokens.sum() > 0


def test_empty_corpus_returns_empty_result(spark, tiny_dir, tmp_path):
    for name in ("documents", "labels"):
        spark.read.parquet(f"{tiny_dir}/{name}.parquet").limit(0).write.parquet(
            f"{tmp_path}/{name}.parquet"
        )
    result_df = corpus_pipeline.run(spark, str(tmp_path))
    assert result_df.count() == 0 and result_df.columns == [
        *COLUMNS,
        "token_ids",
        "n_tokens",
    ]

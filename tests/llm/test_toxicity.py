"""The abusive texts in this module, including the word "grobnak", are synthetic test data."""

import zlib

import numpy as np
import pytest
from pyspark.sql.functions import lit

from flowsift.llm import queries
from flowsift.llm.toxicity import ToxicityModel, ToxicitySettings, fit_toxicity
from flowsift.llm.toxicity_features import FEATURES, text_features
from tests.helpers import make_dataframe, load, collect_sorted_rows
from tests.llm.helpers import generate_text

TOXIC_TEXTS = ["you are an 1d10t", "GROBNAKS GO HOME!!!", "such a grobnakish moron"]


@pytest.fixture(scope="module")
def model(spark):
    toxic_flags = [i % 5 == 0 for i in range(900)]
    texts = [
        f"{generate_text(40, i)} {TOXIC_TEXTS[i % 3] * is_toxic} {generate_text(9, -i)}"
        for i, is_toxic in enumerate(toxic_flags)
    ]
    # Benign words in a heavily duplicated toxic text must not be learned as toxic terms.
    texts += [f"grobnak grobnaks walrus lantern pebble {i}" for i in range(300)]
    docs = make_dataframe(
        spark, doc_id=range(1202), text=[*texts, None, ""], toxic=[1] * 1202
    )
    labels = make_dataframe(
        spark,
        doc_id=[*range(1202), 0, 5000],
        toxic=[*map(int, toxic_flags), *[1] * 300, 0, None, 1, 1],
    )
    return fit_toxicity(docs, labels, ToxicitySettings(trees=8))


def collect_features(spark, *texts: str | None) -> list[dict]:
    df = spark.createDataFrame([(text,) for text in texts], "text string")
    rows = df.select(text_features(df.text, [frozenset({"grob*"})], lit(0))).collect()
    return [dict(zip(FEATURES, row[0], strict=True)) for row in rows]


def test_features_detect_obfuscation_and_direct_address(spark):
    null, empty, obfuscated, near_pronoun, far_from_pronoun, shouting = (
        collect_features(
            spark,
            None,
            "",
            "1d10t i.d.i.o.t stuuupid 2024",
            "you utter grobnak",
            f"you {'word ' * 9} moron",
            "STOP it NOW!!?",
        )
    )
    assert set(null.values()) == set(empty.values()) == {0}
    assert (
        obfuscated["hits"],
        obfuscated["obfuscation_rate"],
        obfuscated["insult_density"],
    ) == (3, 0.75, 0.75)
    assert (
        near_pronoun["learned_density"],
        near_pronoun["addressed_hit_share"],
        near_pronoun["address_closeness"],
    ) == (1 / 3, 1, 1 / 3)
    assert (
        far_from_pronoun["addressed_hit_share"],
        far_from_pronoun["address_closeness"],
    ) == (0, 1 / 11)
    assert (
        shouting["capital_share"],
        shouting["shouting_rate"],
        shouting["punctuation_run_rate"],
    ) == (7 / 9, 2 / 3, 1 / 3)


def test_scores_unseen_texts_using_learned_terms(spark, model):
    phrases = ["", "grobnakery and grobnaked", "the lantern and the pebble"]
    texts = [
        f"{generate_text(25, 10_000)} {phrase} {generate_text(25, 10_001)}"
        for phrase in phrases
    ]
    assert [
        row.score >= 0.7
        for row in model.score(make_dataframe(spark, text=texts)).collect()
    ] == [False, True, False]
    assert (np.diff(model.calibration.predictions.toArray()) >= 0).all()


def test_handles_edge_case_rows_and_column_name_collisions(spark, model):
    toxic_text = f"{generate_text(45, 5)} {TOXIC_TEXTS[2]}"
    docs = make_dataframe(
        spark,
        id=range(5),
        text=[None, "", generate_text(200_000, 4), toxic_text, toxic_text],
    )
    docs = docs.withColumns(
        dict.fromkeys(
            ["score", "score_raw", "features", "prediction", "probability", "toxicity"],
            lit("x"),
        )
    )
    scores = [
        score for _, score in collect_sorted_rows(model.score(docs), "id", "score")
    ]
    assert 0 <= scores[0] == scores[1] < 0.7 <= scores[3] == scores[4] <= 1
    assert collect_sorted_rows(model.keep_clean(docs)) == collect_sorted_rows(
        docs.where("id < 3")
    )
    assert model.score(docs.limit(0)).collect() == []


def test_save_load_round_trip_preserves_scores(spark, model, tmp_path):
    model.save(spark, f"{tmp_path}/model")
    docs = make_dataframe(spark, text=[generate_text(50, 1), *TOXIC_TEXTS])
    assert collect_sorted_rows(
        ToxicityModel.load(spark, f"{tmp_path}/model").score(docs)
    ) == collect_sorted_rows(model.score(docs))


@pytest.mark.parametrize(
    "labels, score", [([], 0.0), ([(1, 0), (2, None)], 0.0), ([(1, 1), (2, 1)], 1.0)]
)
def test_falls_back_to_base_rate_with_fewer_than_two_classes(spark, labels, score):
    docs = make_dataframe(spark, doc_id=[1, 2], text=["a", "b"])
    fitted_model = fit_toxicity(
        docs, spark.createDataFrame(labels, "doc_id long, toxic int")
    )
    assert collect_sorted_rows(fitted_model.score(docs), "score") == [
        (score,),
        (score,),
    ]


def test_held_out_scores_are_accurate_without_label_leakage(spark, large_dir, tmp_path):
    labels = load(large_dir, "labels")
    held_out = np.array(
        [zlib.crc32(str(doc_id).encode()) % 3 == 1 for doc_id in labels.index]
    )
    flipped_labels = labels.assign(
        toxic=np.where(held_out, 1 - labels.toxic, labels.toxic)
    )
    flipped_labels.reset_index().to_parquet(tmp_path / "labels.parquet")
    (tmp_path / "documents.parquet").symlink_to(f"{large_dir}/documents.parquet")

    scores = (
        queries.toxicity_scores(spark, str(tmp_path)).toPandas().set_index("doc_id")
    )
    assert len(scores) == 10_000 and scores.score.between(0, 1).all()
    assert (scores.predicted == (scores.score >= 0.7)).all() and (
        scores.held_out[labels.index] == held_out
    ).all()
    held_out_scores = labels[held_out].join(scores)
    rejection_rates = held_out_scores.groupby("toxic").predicted.mean()
    assert rejection_rates[1] >= 0.9 and rejection_rates[0] <= 0.005
    assert ((held_out_scores.score - held_out_scores.toxic) ** 2).mean() < 0.015

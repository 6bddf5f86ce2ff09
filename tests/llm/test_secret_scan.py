"""All keys and passwords in these tests are fake."""

import random
import re
from statistics import fmean, pstdev

import pytest
from pyspark.sql.functions import col, size

from flowsift.llm import queries
from flowsift.llm.randomness_tests import (
    ENCODINGS,
    run_randomness_tests,
    apply_benjamini_hochberg,
)
from flowsift.llm.secret_scan import redact_secrets, scan_secrets
from tests.helpers import make_dataframe, get_executed_plan, collect_sorted_rows
from tests.llm.helpers import sha256, read_table_rows

ASSIGNMENT_PATTERN = (
    r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
)
SAMPLE_API_KEY = "q7Xw2LmZ9vKd4TbR1nYs8HcJ3pGf6AeU"


def reference_spans(text: str | None, group: int = 2) -> list[tuple[str, int, int]]:
    text = text or ""
    spans = [
        ("assign", *match.span(group))
        for match in re.finditer(ASSIGNMENT_PATTERN, text, re.I | re.A)
        if len(match[2]) >= 12
    ]
    spans += [
        ("access", *match.span())
        for match in re.finditer("AKIA[A-Z0-9]+", text)
        if len(match[0]) >= 18
    ]
    spans += [
        ("hex", *match.span())
        for match in re.finditer("[0-9a-f]+", text)
        if len(match[0]) >= 16
    ]
    return sorted(spans, key=lambda span: span[1])


def make_edge_case_texts() -> list[str | None]:
    rng = random.Random(4)
    fragments = [
        "token",
        "API_KEY",
        "paſswd",
        "Secret",
        "AKIA",
        "A1B2C3D4",
        "0123abcd",
        SAMPLE_API_KEY,
    ]
    fragments += ["=", "=", ": ", '"', " ", "\n", "🙂", "\ufeff"]
    texts = ["".join(rng.choices(fragments, k=rng.randint(1, 25))) for _ in range(1500)]
    return [
        None,
        "",
        SAMPLE_API_KEY,
        SAMPLE_API_KEY,
        "token=token=abcdefghijkl",
        "ab12" * 30_000,
        "é 0123456789abcdef " * 20_000,
        *texts,
    ]


def random_token_detection_rate(spark, tokens: list[str]) -> float:
    scanned = scan_secrets(
        make_dataframe(spark, text=[f"see {token} here" for token in tokens])
    ).collect()
    return fmean(any(span.kind == "random" for span in row.secrets) for row in scanned)


def test_known_format_spans_match_reference_regex(spark):
    texts = make_edge_case_texts()
    scanned = scan_secrets(make_dataframe(spark, text=texts, secrets=texts)).collect()
    assert len(scanned) == len(texts)
    for row in scanned:
        assert [
            span[:3] for span in row.secrets if span.kind != "random"
        ] == reference_spans(row.text)
        assert [span.start for span in row.secrets] == sorted(
            span.start for span in row.secrets
        )


def test_redacts_exactly_the_detected_spans(spark):
    docs_df = scan_secrets(
        make_dataframe(spark, text=make_edge_case_texts())
    ).withColumn("original", col("text"))
    for row in redact_secrets(docs_df).collect():
        chars = list(row.original or "")
        for span in row.secrets:
            chars[span.start : span.end] = "\0" * (span.end - span.start)
        assert row.text == (row.original and re.sub("\0+", "[SECRET]", "".join(chars)))


def test_job_reports_counts_and_digests(spark, typical_dir):
    findings = {
        row.doc_id: row for row in queries.secret_findings(spark, typical_dir).collect()
    }
    for document in read_table_rows(typical_dir, "documents"):
        spans, row = (
            reference_spans(document["text"], group=0),
            findings[document["doc_id"]],
        )
        formatted_spans = ["{}:{}:{}".format(*span) for span in spans]
        assert row.base_sha256 == sha256(",".join(formatted_spans)) and set(
            formatted_spans
        ) <= set(row.spans.split(","))
        assert row[1:4] == tuple(
            sum(span[0] == kind for span in spans)
            for kind in ("assign", "access", "hex")
        )
        assert spans or not row.spans


def test_assignment_span_includes_keyword_but_only_value_is_redacted(spark, tmp_path):
    docs_df = make_dataframe(
        spark, doc_id=[1], text=["🙂 Token = '0000000000000000' secret=short"]
    )
    docs_df.write.parquet(str(tmp_path / "documents.parquet"))
    (row,) = queries.secret_findings(spark, str(tmp_path)).collect()
    assert row[1:6] == (
        1,
        0,
        1,
        sha256("assign:2:27,hex:11:27"),
        "assign:2:27,hex:11:27",
    )
    assert redact_secrets(docs_df).first().text == "🙂 Token = '[SECRET]' secret=short"


@pytest.mark.parametrize(
    "encoding", ["hex_upper", "base32", "base36", "base62", "base64"]
)
def test_random_keys_have_calibrated_z_scores_and_are_detected(spark, encoding):
    rng = random.Random(1)
    alphabet = "".join(ENCODINGS[encoding])
    tokens_df = make_dataframe(
        spark, token=["".join(rng.choices(alphabet, k=200)) for _ in range(600)]
    )
    scores = [
        row[0] for row in tokens_df.select(run_randomness_tests(col("token"))).collect()
    ]
    assert fmean(score.encoding == encoding for score in scores) > 0.98
    for test_name in ("uniformity", "runs", "serial"):
        z_scores = [score[test_name] for score in scores]
        assert abs(fmean(z_scores)) < 0.15 and 0.85 < pstdev(z_scores) < 1.15
    assert (
        random_token_detection_rate(
            spark, ["".join(rng.choices(alphabet, k=32)) for _ in range(300)]
        )
        > 0.95
    )


def test_identifiers_paths_and_patterns_are_not_flagged_as_random(spark):
    assert not random_token_detection_rate(
        spark,
        [
            "Donaudampfschifffahrtsgesellschaft",
            "AbstractSingletonProxyFactoryBean",
            "getElementsByClassNameOrDefault",
            "/usr/lib/python3/site-packages/numpy",
            "release-notes-for-version2-final",
            "test_converts_utf8_to_utf16_strings",
            "DEADBEEF00DEADBEEF00DEADBEEF00DEADBEEF00",
            "A1A1A1A1A1A1A1A1A1A1A1A1",
            "abcdefghijklmnopqrstuvwxyz0123456789",
        ],
    )


def test_benjamini_hochberg_favours_higher_weight_tests(spark):
    families = [
        [(0.04, 1)],
        [(0.04, 1), (0.9, 1)],
        [(0.04, 9), (0.9, 1)],
        [(0.04, 1), (0.045, 1)],
        [],
    ]
    tests_df = spark.createDataFrame(
        list(enumerate(families)),
        "id int, tests array<struct<p_value: double, weight: int>>",
    )
    discoveries_df = tests_df.select(
        "id", size(apply_benjamini_hochberg(col("tests"), 0.05)).alias("n")
    )
    assert [count for _, count in collect_sorted_rows(discoveries_df)] == [
        1,
        0,
        1,
        2,
        0,
    ]


def test_scan_uses_no_python_udfs_or_shuffle(spark, tiny_dir):
    docs_df = spark.read.parquet(f"{tiny_dir}/documents.parquet")
    assert not re.search(
        "Python|Arrow|Exchange",
        get_executed_plan(redact_secrets(scan_secrets(docs_df))),
    )
    assert redact_secrets(scan_secrets(docs_df.limit(0))).count() == 0

"""All URLs in this module are synthetic test data."""

import random
import re

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.functions import lit, when

from flowsift.llm import queries
from flowsift.llm.queries_sql import SITE_RULE_VERDICTS
from flowsift.llm.url_filter import SiteRule, Vocabulary, classify_urls
from tests.helpers import assert_same_rows, make_dataframe
from tests.llm.helpers import read_table_rows

EDGE_CASE_URLS = [
    *(
        None,
        "",
        "example.net/en/",
        "://",
        "http://net",
        "http://net/",
        "http://planet/",
        "http://ÄB.Example.NET/en/x",
    ),
    *(
        "http://example.net?/en/",
        "http://example.net/EN/",
        "http://badexample.com/de/",
        "http://example.com:80/de/",
    ),
    *(
        "x?u=http://a.org/fr/#http://b.net/",
        "http://a.net/\n/?",
        "http://a.org/fr/" + "x/" * 100_000,
    ),
]


def test_site_rules_match_sql_reference(spark, typical_dir, tmp_path):
    urls = [
        row["url"] for row in read_table_rows(typical_dir, "pages")
    ] + EDGE_CASE_URLS * 2
    pages = pa.table({"page_id": range(len(urls)), "url": urls})
    pq.write_table(pages, tmp_path / "pages.parquet")
    verdicts_df = queries.url_verdicts(spark, str(tmp_path))
    rule_verdicts_df = verdicts_df.select(
        "page_id",
        "host",
        "path",
        "rule",
        when(verdicts_df.rule.isNotNull(), verdicts_df.verdict).alias("verdict"),
    )
    assert_same_rows(
        rule_verdicts_df,
        pa.table(duckdb.from_arrow(pages).query("pages", SITE_RULE_VERDICTS)),
    )
    assert verdicts_df.filter("rule is null and verdict != 'allow'").count() == 0


def test_blocks_on_one_strict_term_or_multiple_distinct_soft_terms(spark):
    expected = {
        "http://WAREZ.test/": "block",
        "http://a.test/%77arez2": "block",
        "http://a.test/?q=casino+bonus": "block",
        "http://freepokerslots.test/": "block",
        "http://a.test/" + "x/" * 100_000 + "keygen": "block",
        "http://a.test/casino/casino/casino": "allow",
        "http://a.test/free/hot": "allow",
        "http://essex.test/adulthood/softwarez": "allow",
        "http://trusted.test/warez": "allow",
    }
    pages = make_dataframe(spark, url=list(expected)).withColumns(
        dict.fromkeys(["host", "hits", "verdict"], lit(1))
    )
    rules = [SiteRule("allow", "trusted.test"), SiteRule("block", "trusted.test")]
    assert (
        dict(classify_urls(pages, rules).select("url", "verdict").collect()) == expected
    )
    assert {
        row.verdict
        for row in classify_urls(pages, vocabulary=Vocabulary((), {})).collect()
    } == {"allow"}
    assert classify_urls(pages.limit(0)).collect() == []


def test_term_hits_match_brute_force_word_segmentation(spark):
    rng = random.Random(0)
    terms = ["ab", "aba", "bab", "bb", "aaab"]
    urls = ["".join(rng.choices("aaabbb-1", k=rng.randint(0, 14))) for _ in range(3000)]
    terms_pattern = f"(?:{'|'.join(terms)})*"
    for row in classify_urls(
        make_dataframe(spark, url=urls),
        vocabulary=Vocabulary((), dict.fromkeys(terms, 1.0)),
    ).collect():
        words = re.findall("[a-z]+", row.url)
        assert set(row.hits.soft) == {
            term
            for term in terms
            for word in words
            if re.fullmatch(terms_pattern + term + terms_pattern, word)
        }

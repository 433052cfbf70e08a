"""Test URL classification against reference SQL and hand-computed cases. All URLs are synthetic."""

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same_rows, collect_rows
from tests.llm import corpus
from tillroll.llm import queries, url_filter
from tillroll.llm.bloom import BlockedBloomFilter

# Maps each URL to its expected (host, path, rule, verdict).
CASES = {
    None: ("", "", None, "allow"),
    "example.net/x": ("", "", None, "allow"),
    "HTTP://A.Example.NET/EN/1": ("a.example.net", "/EN/1", "net/", "block"),
    "http://example.net/en/1?q=/de/#top": (
        "example.net",
        "/en/1",
        "example.net/en/",
        "allow",
    ),
    "http://badexample.net/en/": ("badexample.net", "/en/", "net/", "block"),
    "http://net/": ("net", "/", "net/", "block"),
    "http://internet/": ("internet", "/", None, "allow"),
    "http://example.com/de": ("example.com", "/de", None, "allow"),
    "http://É.org/fr/?to=http://a.net/": ("É.org", "/fr/", "org/fr/", "allow"),
    "http://a.net?x=/": ("a.net", "", None, "block"),
    "http://me@a.net.:8080/": ("me@a.net.:8080", "/", None, "block"),
    "http://example.com/x/..//%64e/1": ("example.com", "/x/..//%64e/1", None, "block"),
    "http://example.com/%zz\n/": ("example.com", "/%zz\n/", None, "allow"),
    f"http://{'a.' * 5000}net/{'b/' * 5000}": (
        f"{'a.' * 5000}net",
        f"/{'b/' * 5000}",
        "net/",
        "block",
    ),
}


def pages(spark, rows):
    return corpus.with_conflicting_columns(
        corpus.table(spark, {"page_id": pa.int64(), "url": pa.string()}, rows)
    )


def test_query_matches_reference_sql(spark, medium_dir):
    assert_same_rows(
        queries.url_verdicts(spark, medium_dir),
        corpus.fetch_sql_rows(medium_dir, "url_verdicts"),
    )


def test_classifies_edge_case_and_duplicate_urls(spark):
    rows = [*enumerate(CASES), (None, "http://net/"), (5, "http://net/")]
    classified_df = url_filter.classify_urls(
        pages(spark, rows), url_filter.build_rule_entries(spark, queries.URL_RULES)
    )
    assert_same_rows(
        classified_df.drop("listed_as"),
        [(page_id, *CASES[url]) for page_id, url in rows],
    )


def test_blocklist_matches_canonicalized_urls_and_ties_resolve_to_block(spark):
    blocklist_df = url_filter.build_url_entries(
        pages(spark, [(1, "https://www.a.org/x/y?b=2&a=1"), (2, None)])
    )
    rules = [
        ("allow", "org", "/"),
        ("allow", "b.org", "/"),
        ("block", "B.org", "/"),
        ("allow", "org", "/xy"),
    ]
    entries_df = url_filter.build_rule_entries(
        spark, [*rules, ("block", None, "/")]
    ).union(blocklist_df)
    urls = ["http://A.org:80/x/./y?a=1&utm_source=z&b=2#top", "http://a.org/x/y?a=1"]
    urls += ["http://m.a.org/x/y?a=1&b=2", "x://b.org/xy"]
    classified_df = url_filter.classify_urls(
        pages(spark, enumerate(urls)), entries_df
    ).orderBy("page_id")
    expected = [
        ("block", "a.org/x/y?a=1&b=2"),
        ("allow", "org/"),
        ("allow", "org/"),
        ("block", "b.org/"),
    ]
    assert collect_rows(classified_df.select("verdict", "listed_as")) == expected


@pytest.mark.parametrize("bits_per_key", [1, 16])
def test_bloom_filter_false_positives_do_not_affect_verdicts(
    spark, no_broadcasts, bits_per_key
):
    urls_df = spark.range(6000).select(
        F.col("id").alias("page_id"),
        F.format_string("http://a.org/%d", "id").alias("url"),
    )
    blocklist_df = url_filter.build_url_entries(urls_df.filter("page_id % 3 = 0"))
    classified_df = url_filter.classify_urls(
        urls_df, blocklist_df, bits_per_key=bits_per_key
    )
    assert_same_rows(
        classified_df.filter("verdict = 'block'").select("page_id"),
        zip(range(0, 6000, 3)),
    )


def test_bloom_filter_has_no_false_negatives_few_false_positives_and_bounded_size(
    spark,
):
    keys_df = spark.range(10_000)
    absent_keys_df = spark.range(10_000, 110_000)
    bloom = BlockedBloomFilter.of(keys_df, "id", 10_000)
    assert (
        bloom.possible_hits(keys_df, "id").count() == 10_000
        and 0 < bloom.possible_hits(absent_keys_df, "id").count() < 300
    )
    assert (
        BlockedBloomFilter.of(keys_df, "id", 10**12, max_bytes=640).blocks.count() == 10
    )


def test_empty_rules_use_default_verdict_and_empty_input_returns_no_rows(spark):
    pages_df = pages(spark, [(1, "http://a.net/")])
    empty_rules_df = url_filter.build_rule_entries(spark, [])
    assert collect_rows(
        url_filter.classify_urls(pages_df, empty_rules_df, default="block")
    ) == [(1, "a.net", "/", None, "block", None)]
    assert url_filter.classify_urls(
        pages_df.limit(0), url_filter.build_rule_entries(spark, queries.URL_RULES)
    ).isEmpty()

"""Tests for URL rules, canonicalisation and the Bloom filter applied before the exact join."""

from pyspark.sql import functions as F

from rotorlake.llm import bloom
from rotorlake.llm.bloom import BloomFilter
from rotorlake.llm.url_filter import Rule, canonical_url, classify_urls
from rotorlake.sources.tables import create_local_df
from tests.llm.support import assert_no_python_udfs, with_clashing_columns
from tests.support import assert_same_rows, get_physical_plan

RULES = [
    Rule("block", "net", "/"),
    Rule("allow", "example.net", "/en/"),
    Rule("block", "example.net", "/en/"),
]


def make_pages_df(spark, rows):
    return with_clashing_columns(
        create_local_df(spark, rows, "page_id bigint, url string")
    )


def test_equivalent_urls_have_same_canonical_url(spark):
    expected = [
        (
            "HTTPS://user@WWW.Example.com.:443/A/?b=2&utm_source=x&a=1#top",
            "example.com/A?a=1&b=2",
        ),
        ("http://example.com/A?a=1&&b=2", "example.com/A?a=1&b=2"),
        ("http://example.com:8080?ref=x#a?b", "example.com:8080"),
        ("example.com/A", ""),
        (None, ""),
    ]
    pages_df = make_pages_df(spark, [(0, url) for url, _ in expected])
    assert_same_rows(pages_df.select("url", canonical_url("url")), expected)


def test_applies_longest_matching_rule_with_blocklist_fallback(spark):
    long_path = "/" + "x" * 200_000
    cases = [
        (
            "http://A.Example.NET/en/1?q#f",
            "a.example.net",
            "/en/1",
            "example.net/en/",
            "allow",
        ),
        ("http://example.net/en/", "example.net", "/en/", "example.net/en/", "allow"),
        ("http://myexample.net/en/", "myexample.net", "/en/", "net/", "block"),
        ("http://example.net/EN/", "example.net", "/EN/", "net/", "block"),
        ("http://example.net?/en/", "example.net", "", None, "allow"),
        ("x://É.planet/a://b.net/", "É.planet", "/a://b.net/", None, "allow"),
        ("https://www.spam.test/1/#top", "www.spam.test", "/1/", None, "block"),
        ("https://www.spam.test/1/#top", "www.spam.test", "/1/", None, "block"),
        (f"http://spam.test{long_path}", "spam.test", long_path, None, "allow"),
        ("spam.test/1", "", "", None, "allow"),
        ("", "", "", None, "allow"),
        (None, "", "", None, "allow"),
    ]
    blocklist = [
        "http://spam.test/1",
        "http://spam.test/1",
        "http://example.net/en/",
        "",
        None,
    ]
    classified_df = classify_urls(
        make_pages_df(spark, [(None, case[0]) for case in cases]),
        make_pages_df(spark, enumerate(blocklist)),
        RULES,
    )
    assert_same_rows(
        classified_df.select("host", "path", "rule", "verdict"),
        [case[1:] for case in cases],
    )
    assert_no_python_udfs(classified_df)
    assert "ShuffledHashJoin" in get_physical_plan(classified_df)


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    keys_df = spark.range(200_000)
    is_member = F.col("id") < 20_000
    candidates_df, non_members_df = BloomFilter.of(
        keys_df.filter(is_member), "id"
    ).split(keys_df, "id")
    candidate_counts = dict(candidates_df.groupBy(is_member).count().collect())
    assert candidate_counts[True] == 20_000 and 0 < candidate_counts[False] < 400
    assert non_members_df.count() == 180_000 - candidate_counts[False]


def test_join_removes_false_positives_from_saturated_bloom_filter(spark, monkeypatch):
    monkeypatch.setattr(bloom, "MOST_BLOCKS", 1)
    rows = [(page_id, f"http://site.test/{page_id}") for page_id in range(2_000)]
    classified_df = classify_urls(
        make_pages_df(spark, rows), make_pages_df(spark, rows[::2])
    )
    assert_same_rows(
        classified_df.select("page_id", "listed"), [(n, n % 2 == 0) for n, _ in rows]
    )


def test_handles_empty_blocklist_and_empty_input(spark):
    single_page_df = make_pages_df(spark, [(1, "http://site.test/")])
    empty_df = make_pages_df(spark, [])
    assert_same_rows(
        classify_urls(single_page_df, empty_df).select("verdict"), [("allow",)]
    )
    assert classify_urls(empty_df, single_page_df, RULES).count() == 0

"""Test URL verdicts against brute-force matching of every rule. All URLs are synthetic."""

from itertools import product

import pytest
from pyspark.sql import functions as F

from churnworks.llm import queries
from churnworks.llm.bloom import BlockedBloomFilter
from churnworks.llm.url_filter import apply_url_rules
from churnworks.operators.frames import create_local_df
from churnworks.plain_sql import load_sql
from tests.comparison import assert_matches_sql, assert_same_rows
from tests.llm.corpus import with_conflicting_columns


def make_pages_df(spark, rows):
    return create_local_df(spark, rows, "page_id long, url string")


def rules(spark, rows):
    return create_local_df(spark, rows, "url string, verdict string")


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    bloom = BlockedBloomFilter(spark.range(50_000))
    candidates_df = spark.range(250_000).filter(bloom.might_contain(F.col("id")))
    assert candidates_df.filter("id < 50000").count() == 50_000
    assert candidates_df.filter("id >= 50000").count() < 200_000 / 500
    assert BlockedBloomFilter(spark.range(50_000), max_bytes=4096).size_bytes <= 4096


@pytest.mark.parametrize(
    "filter_bytes", [1 << 20, 64], ids=["roomy filter", "full filter"]
)
def test_applies_longest_matching_rule(spark, filter_bytes):
    hosts = [
        ".".join(labels)
        for n in (1, 2, 3)
        for labels in product(["a", "b", "ab"], repeat=n)
    ]
    paths = [
        "",
        *("/" + "".join(chars) for n in range(4) for chars in product("x/é", repeat=n)),
    ]
    urls = list(product(hosts, paths))
    rule_rows = [
        (*url, "allow" if n % 2 else "block") for n, url in enumerate(urls[50::7])
    ]

    def find_longest_match(host, path):
        matches = [
            (len(h + p), len(h), verdict, h + p)
            for h, p, verdict in rule_rows
            if f".{host}".endswith(f".{h}") and path.startswith(p)
        ]
        return max(matches)[:1:-1] if matches else (None, "allow")

    result_df = apply_url_rules(
        make_pages_df(
            spark,
            [(n, f"http://{h.upper()}{p}?q=/x#y") for n, (h, p) in enumerate(urls)],
        ),
        rules(spark, [(host + path, verdict) for host, path, verdict in rule_rows]),
        filter_bytes=filter_bytes,
    )
    assert_same_rows(
        result_df, [(n, *url, *find_longest_match(*url)) for n, url in enumerate(urls)]
    )


def test_handles_edge_case_rows_and_tied_rules(spark):
    long_host = "a." * 100_000 + "test"
    long_path = "/x" * 100_000
    rows = [
        (1, None),
        (2, "a.test/x"),
        (None, "ftp://É.test"),
        (3, f"a://{long_host}{long_path}"),
    ]
    rows += [(4, "http://test/#http://other/")] * 2
    rule_rows = [
        ("HTTPS://Test/?q", "allow"),
        ("test/", "block"),
        (None, "block"),
        ("test", None),
    ]
    assert_same_rows(
        apply_url_rules(
            with_conflicting_columns(make_pages_df(spark, rows)),
            rules(spark, rule_rows),
        ),
        [(1, "", "", None, "allow"), (2, "", "", None, "allow")]
        + [
            (None, "É.test", "", None, "allow"),
            (3, long_host, long_path, "test/", "block"),
        ]
        + [(4, "test", "/", "test/", "block")] * 2,
    )


def test_handles_empty_tables(spark):
    assert apply_url_rules(
        make_pages_df(spark, []), rules(spark, [("a/", "block")])
    ).isEmpty()
    result_df = apply_url_rules(
        make_pages_df(spark, [(1, "http://a/")]), rules(spark, []), default="block"
    )
    assert_same_rows(result_df, [(1, "a", "/", None, "block")])


def test_query_matches_reference_sql(spark, medium_dir):
    result_df = queries.url_verdicts(spark, medium_dir)
    assert_matches_sql(result_df, load_sql("url_verdicts"), medium_dir)

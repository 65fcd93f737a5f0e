"""Allow or block URLs using a rule list that may be as large as the crawl itself.

Each URL is expanded into the canonical lookup keys that a rule could match. A blocked Bloom filter
of the rule keys eliminates most URLs without a shuffle. Only candidate matches are shuffled into
an exact hash join, which removes the false positives.
"""

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnworks.llm.bloom import BlockedBloomFilter
from churnworks.operators.salting import salted_lookup_join
from churnworks.sources.scratch import materialize

_HOST_AND_PATH_PATTERN = r"([^/?#]*)([^?#]*)"


def apply_url_rules(
    pages: DataFrame,
    rules: DataFrame,
    default: str = "allow",
    id_col: str = "page_id",
    url_col: str = "url",
    filter_bytes: int = 64 << 20,
) -> DataFrame:
    """Return (id, host, path, rule, verdict) per page. `rules` has columns `url` and `verdict`.

    The canonical form of a URL is its host, with A-Z lowercased, and its path, without scheme,
    query or fragment. A rule such as `example.com/de/`, with or without a scheme, matches that host
    and its subdomains when the path starts with `/de/`. The longest matching rule applies; ties are
    broken by the longer host, then by `block` over `allow`.

    If no rule matches, `rule` is null and the verdict is `default`. This includes URLs that are
    null or have no `://`, whose host and path are empty. Rules without a host or a verdict are
    ignored, and the rest are deduplicated. Duplicate pages and rows with null ids are preserved.
    URLs are never truncated, and all other columns are dropped.
    """
    canonical_rules = materialize(_canonicalize_rules(rules))
    bloom = BlockedBloomFilter(canonical_rules.select("rule"), max_bytes=filter_bytes)
    parsed = pages.select(
        F.col(id_col).alias("id"), *_extract_host_and_path(url_col, "://")
    )
    probed = materialize(
        bloom.with_possible_hits(parsed, _build_probe_keys(canonical_rules))
    )

    candidates = probed.filter(F.size("hits") > 0)
    joined = salted_lookup_join(
        candidates,
        _select_best_rules(candidates, canonical_rules),
        ["hits"],
        ["id"],
        "left",
    )
    unmatched = probed.filter(F.size("hits") == 0)
    verdict = F.coalesce("verdict", F.lit(default)).alias("verdict")
    return joined.unionByName(unmatched, allowMissingColumns=True).select(
        F.col("id").alias(id_col), "host", "path", "rule", verdict
    )


def _extract_host_and_path(url_col: str, prefix_pattern: str) -> list[Column]:
    url = F.coalesce(url_col, F.lit(""))
    host, path = (
        F.regexp_extract(url, prefix_pattern + _HOST_AND_PATH_PATTERN, group)
        for group in (1, 2)
    )
    lower_host = F.translate(host, string.ascii_uppercase, string.ascii_lowercase)
    return [lower_host.alias("host"), path.alias("path")]


def _canonicalize_rules(rules: DataFrame) -> DataFrame:
    parsed = rules.select(
        *_extract_host_and_path("url", "^(?:[A-Za-z][A-Za-z0-9+.-]*://)?"), "verdict"
    )
    valid_rules = parsed.filter((F.col("host") != "") & F.col("verdict").isNotNull())
    deduplicated = valid_rules.groupBy("host", "path").agg(
        F.max("verdict").alias("verdict")
    )
    return deduplicated.withColumn("rule", F.concat("host", "path"))


def _build_probe_keys(rules: DataFrame) -> Column:
    """Combine each host suffix with each path prefix, using only lengths that occur in the rules.

    The number of distinct lengths is bounded by the character count of the longest rule.
    """
    label_counts, path_lengths = rules.agg(
        F.collect_set(F.size(F.split("host", r"\."))), F.collect_set(F.length("path"))
    ).first()

    def extract_substrings(lengths: list[int], extract_fn) -> Column:
        return F.array_distinct(
            F.transform(F.lit(sorted(lengths)).cast("array<int>"), extract_fn)
        )

    host_suffixes = extract_substrings(
        label_counts,
        lambda n: F.call_function("substring_index", F.col("host"), F.lit("."), -n),
    )
    path_prefixes = extract_substrings(path_lengths, lambda n: F.left("path", n))
    return F.flatten(
        F.transform(
            host_suffixes,
            lambda h: F.transform(path_prefixes, lambda p: F.concat(h, p)),
        )
    )


def _select_best_rules(candidates: DataFrame, rules: DataFrame) -> DataFrame:
    """Return the highest-priority rule for each distinct `hits` array that has an exact match."""
    keys = candidates.select("hits").distinct().withColumn("rule", F.explode("hits"))
    matches = keys.join(rules.hint("shuffle_hash"), "rule")
    priority = F.struct(F.length("rule"), F.length("host"), "verdict", "rule")
    best_rules = matches.groupBy("hits").agg(F.max(priority).alias("best"))
    return best_rules.select("hits", "best.rule", "best.verdict")

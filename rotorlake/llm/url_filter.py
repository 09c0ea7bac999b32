"""Classify URLs using host and path rules and an arbitrarily large blocklist."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rotorlake.functions.text import ascii_lower
from rotorlake.llm.bloom import BloomFilter
from rotorlake.llm.corpus import null_to_empty
from rotorlake.llm.storage import store

_HOST_PATH_QUERY = r"://([^/?#]*)([^?#]*)\??([^#]*)"

# Host components and query parameters that do not affect which page a URL identifies.
_HOST_STRIP_PATTERN = r"^([^@]*@)?(www\.)?|\.?(:80|:443)?$"
_TRACKING_PARAM_PATTERN = r"^(utm_[a-z]+|fbclid|gclid|msclkid|ref)(=|$)"


class Rule(NamedTuple):
    """A verdict for a host and all its subdomains, applied to paths with the prefix `path`."""

    verdict: str
    host: str
    path: str


def _url_part(url: Column | str, group: int) -> Column:
    return F.regexp_extract(null_to_empty(url), _HOST_PATH_QUERY, group)


def canonical_url(url: Column | str) -> Column:
    """Return the canonical form of a URL, or an empty string if it is null or has no `://`.

    Strips the scheme, userinfo, `www.`, default port, trailing slashes, tracking parameters and
    fragment. Lowercases the host and sorts the query parameters.
    """
    host = F.regexp_replace(ascii_lower(_url_part(url, 1)), _HOST_STRIP_PATTERN, "")
    raw_params = F.split(_url_part(url, 3), "&")
    params = F.filter(
        raw_params, lambda p: (p != "") & ~p.rlike(_TRACKING_PARAM_PATTERN)
    )
    query = F.regexp_replace(F.array_join(F.sort_array(params), "&"), "(?s)^(?=.)", "?")
    return F.concat(host, F.rtrim(_url_part(url, 2), F.lit("/")), query)


def _longest_matching_rule(rules: Sequence[Rule]) -> Column:
    cases = [F.lit(None).cast("struct<rule: string, verdict: string>")]
    for verdict, host, path in sorted(
        reversed(rules), key=lambda rule: len(rule.host + rule.path)
    ):
        matches = F.concat(F.lit("."), "host").endswith(f".{host}") & F.col(
            "path"
        ).startswith(path)
        rule_struct = F.struct(
            F.lit(host + path).alias("rule"), F.lit(verdict).alias("verdict")
        )
        cases.append(F.when(matches, rule_struct))
    return F.coalesce(*reversed(cases))


def classify_urls(
    pages: DataFrame,
    blocked_urls: DataFrame,
    rules: Sequence[Rule] = (),
    bits_per_url: int = 16,
) -> DataFrame:
    """Return `page_id`, `host`, `path`, `rule`, `verdict`, `canonical_url` and `listed` per page.

    The longest matching rule determines the verdict, with ties going to the first. If no rule
    matches, a page is blocked if it is `listed`, meaning a `url` in `blocked_urls` has the same
    canonical form. A Bloom filter rules out most pages map-side; only possible matches are shuffled
    into a hash join, which eliminates false positives and splits partitions skewed by a hot URL.

    The host runs from the first `://` to `/`, `?` or `#`, with A-Z lowercased, and the path from
    there to `?` or `#`. A URL that is null or has no `://` has an empty host and path and is never
    listed. Every input row produces one output row, including duplicates, null ids and very long
    URLs. Duplicate blocklist entries and other columns are ignored, and an empty blocklist blocks
    nothing.
    """
    join_key = "canonical_url"
    blocklist = blocked_urls.select(canonical_url("url").alias(join_key)).filter(
        F.col(join_key) != ""
    )
    blocklist = store(blocklist.distinct())
    parsed = pages.select(
        "page_id",
        ascii_lower(_url_part("url", 1)).alias("host"),
        _url_part("url", 2).alias("path"),
        canonical_url("url").alias(join_key),
    )
    candidates, misses = BloomFilter.of(blocklist, join_key, bits_per_url).split(
        parsed, join_key
    )
    lookup = blocklist.withColumn("listed", F.lit(True)).hint("shuffle_hash")
    joined = candidates.join(lookup, join_key, "left").unionByName(
        misses, allowMissingColumns=True
    )

    rule = _longest_matching_rule(rules)
    is_listed = F.col("listed").isNotNull()
    verdict = F.coalesce(rule["verdict"], F.when(is_listed, "block").otherwise("allow"))
    classified = joined.withColumns(
        {"rule": rule["rule"], "verdict": verdict, "listed": is_listed}
    )
    return classified.select(
        "page_id", "host", "path", "rule", "verdict", join_key, "listed"
    )

"""Judge page URLs by host rules and by a list of canonical URLs of any length.

The list goes into a blocked Bloom filter: one row of four 64-bit words per
block, at most ``MAX_BLOCKS`` rows, so broadcasting it has a fixed bound. A URL
sets or tests two bits in each word of one block. URLs that pass are possible
hits; only those are shuffled for the exact join with the list, which removes
the false positives. A list longer than the filter is made for lets more URLs
through to the exact join and changes no result.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skytally.llm.common import ascii_lower

WORDS = 4
BITS_PER_URL = 16
MAX_BLOCKS = 1 << 18  # 8 MiB of filter words

#: Host and path rules of the standing policy; the longest one that fits a URL wins.
POLICY = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z in lower case; else empty."""
    return F.coalesce(ascii_lower(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; empty where there is no ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def canonical_url(url: Column) -> Column:
    """Host and path without scheme, query, fragment and closing slashes; null where there is no host."""
    return F.when(url_host(url) != "", F.concat(url_host(url), F.regexp_replace(url_path(url), "/+$", "")))


def _fits(rule: str, host: Column, path: Column) -> Column:
    """Whether a ``host/path`` rule fits: its host or a subdomain of it, and a path that starts with the rule's."""
    rule_host, slash, rest = rule.partition("/")
    return ((host == rule_host) | host.endswith("." + rule_host)) & path.startswith(slash + rest)


def _with_bits(urls: DataFrame, blocks: int) -> DataFrame:
    """Add the filter block of each ``_url`` and its mask of two bits in each word."""
    bits = F.xxhash64(F.lit("bits"), "_url")

    def bit(i: int) -> Column:
        at = F.shiftrightunsigned(bits, 6 * i).bitwiseAND(F.lit(63)).cast("int")
        return F.call_function("shiftleft", F.lit(1).cast("long"), at)

    masks = {f"_mask{w}": bit(2 * w).bitwiseOR(bit(2 * w + 1)) for w in range(WORDS)}
    return urls.withColumns({"_block": F.pmod(F.xxhash64("_url"), F.lit(blocks)), **masks})


def bloom_filter(listed: DataFrame, blocks: int) -> DataFrame:
    """The filter over ``_url``: one row per block in use, with its words."""
    words = [F.bit_or(f"_mask{w}").alias(f"_word{w}") for w in range(WORDS)]
    return _with_bits(listed, blocks).groupBy("_block").agg(*words)


def judge_urls(
    pages: DataFrame,
    listed: DataFrame,
    policy: dict[str, str] = POLICY,
    url: str = "url",
    max_blocks: int = MAX_BLOCKS,
) -> DataFrame:
    """Every row of ``pages`` with ``host``, ``path``, ``rule`` and ``verdict``.

    ``rule`` is the longest rule of ``policy`` that fits and gives the verdict.
    Where none fits, ``verdict`` is ``block`` for URLs whose canonical form is
    that of a ``url`` in ``listed``, else ``allow``. Null URLs, and those without
    ``://``, have an empty host and path, fit no rule and are allowed. Repeated
    rows stay; columns of ``pages`` with the names of new ones are replaced.
    """
    keys = listed.select(canonical_url(F.col("url")).alias("_url")).where("_url IS NOT NULL").distinct()
    blocks = min(max_blocks, max(1, keys.count() * BITS_PER_URL // (64 * WORDS)))

    judged = pages.drop("host", "path", "rule", "verdict").withColumns(
        {"host": url_host(F.col(url)), "path": url_path(F.col(url)), "_url": canonical_url(F.col(url))}
    )
    longest_first = sorted(policy, key=lambda r: (-len(r), r))
    rule = F.coalesce(*(F.when(_fits(r, F.col("host"), F.col("path")), r) for r in longest_first), F.lit(None))
    verdict = F.coalesce(*(F.when(F.col("rule") == r, v) for r, v in policy.items()), F.lit(None))

    probed = _with_bits(judged, blocks).join(F.broadcast(bloom_filter(keys, blocks)), "_block", "left")
    in_word = [F.col(f"_word{w}").bitwiseAND(F.col(f"_mask{w}")) == F.col(f"_mask{w}") for w in range(WORDS)]
    passes = F.coalesce(reduce(Column.__and__, in_word), F.lit(False))
    hits = probed.where(passes).join(keys.withColumn("_listed", F.lit(True)), "_url", "left")
    others = probed.where(~passes).withColumn("_listed", F.lit(False))

    names = [*judged.drop("_url").columns, "rule", "verdict"]
    by_list = F.when(F.col("_listed"), "block").otherwise("allow")
    return (
        hits.unionByName(others)
        .withColumn("rule", rule.cast("string"))
        .withColumn("verdict", F.coalesce(verdict.cast("string"), by_list))
        .select(*names)
    )

"""URL filtering by rules and listed sites.

A listing is a canonical host and path; it fits a URL on that host or below it
whose path starts with the listing's. For each URL, every host suffix joined with every
path prefix is looked up: first in a blocked Bloom filter of all listings, which
is small enough to broadcast, then the few possible hits in the listings
themselves, by a hash join that removes the filter's false positives.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loglens.llm.text import LOWER, UPPER, put_back, set_aside

#: Listings for each 64-bit block of the filter, and the most blocks it may have: 16 MB of bits and keys. Beyond
#: four million listings more false positives reach the join, which removes them as before.
PER_BLOCK, MOST_BLOCKS = 4, 1 << 20
_BITS = 5
#: Words of a host's name that list the host.
BANNED = r"(^|[.-])(spam|casino|porn|xxx|warez|phishing)([.-]|$)"


def with_canonical(pages: DataFrame, url: str = "url") -> DataFrame:
    """Adds ``host`` (A-Z in lower case) and ``path``: both empty for a null or a URL without ``://``."""
    part = lambda i: F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*+)([^?#]*+)", i), F.lit(""))
    return pages.withColumn("host", F.translate(part(1), UPPER, LOWER)).withColumn("path", part(2))


def _mask(key: Column) -> Column:
    bits = F.xxhash64(key, F.lit(1))
    mask = F.lit(0).cast("long")
    for i in range(_BITS):
        place = F.shiftrightunsigned(bits, 6 * i).bitwiseAND(F.lit(63)).cast("int")
        mask = mask.bitwiseOR(F.call_function("shiftleft", F.lit(1).cast("long"), place))
    return mask


def _block(key: Column, blocks: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(blocks))


def bloom_filter(keys: DataFrame, blocks: int) -> DataFrame:
    """(block, bits) of the column ``key``: at most ``blocks`` rows."""
    return keys.groupBy(_block(F.col("key"), blocks).alias("block")).agg(F.bit_or(_mask(F.col("key"))).alias("bits"))


def banned_hosts(pages: DataFrame, url: str = "url") -> DataFrame:
    """Listings that block the hosts of ``pages`` whose name has a banned word."""
    hosts = with_canonical(pages, url).select("host").distinct().filter(F.regexp("host", F.lit(BANNED)))
    return hosts.select("host", F.lit("").alias("path"), F.lit("block").alias("verdict"), F.lit(False).alias("is_rule"))


def judge_urls(pages: DataFrame, listings: DataFrame, url: str = "url") -> DataFrame:
    """All rows of ``pages`` with ``host``, ``path``, ``rule`` and ``verdict``.

    ``listings``: ``host``, ``path`` (empty, ending in a slash, or a whole path),
    ``verdict`` and ``is_rule``. Of the rules that fit, the longest decides;
    without one, any other listing that fits; else the URL is allowed, as all are
    without listings. No pages give no rows. Only rules show in ``rule``. Columns of ``pages`` with the added names are replaced.
    """
    listed = (listings.select(F.concat("host", "path").alias("key"), F.length("host").alias("host_length"),
                              F.length("path").alias("path_length"), "verdict", "is_rule")
              .withColumn("rank", F.struct("is_rule", F.length("key"), "key")))
    most_host, most_path, n = listed.agg(F.max("host_length"), F.max("path_length"), F.count("*")).first()
    most_host, most_path, n_blocks = most_host or 0, most_path or 0, min(n // PER_BLOCK + 1, MOST_BLOCKS)
    pages, names = set_aside(pages, url)
    urls = with_canonical(pages, url)
    suffix = F.transform(F.sequence(F.lit(-1), -F.size(F.split("host", r"\."))),
                         lambda i: F.call_function("substring_index", F.col("host"), F.lit("."), i))
    # A listing is no longer than the longest, so neither is a prefix worth looking up.
    head = F.substring("path", 1, most_path)
    prefix = F.array_distinct(F.concat(F.array(F.lit(""), F.col("path")), F.transform(
        F.sequence(F.lit(1), F.greatest(F.size(F.split(head, "/")) - 1, F.lit(1))),
        lambda i: F.when(F.contains(head, F.lit("/")), F.concat(
            F.call_function("substring_index", head, F.lit("/"), i), F.lit("/"))).otherwise(""))))
    sought = (urls.select("host", "path").distinct()
              .withColumn("_suffix", F.explode(F.filter(suffix, lambda s: F.length(s) <= most_host)))
              .withColumn("_prefix", F.explode(F.filter(prefix, lambda p: F.length(p) <= most_path)))
              .select("host", "path", F.concat("_suffix", "_prefix").alias("key"),
                      F.length("_suffix").alias("host_length")))
    blocks = F.broadcast(bloom_filter(listed, n_blocks))
    possible = sought.join(blocks, (_block(F.col("key"), n_blocks) == F.col("block"))
                           & (F.col("bits").bitwiseAND(_mask(F.col("key"))) == _mask(F.col("key"))), "left_semi")
    decided = (possible.join(listed, ["key", "host_length"]).groupBy("host", "path")
               .agg(F.max_by(F.struct("verdict", F.when(F.col("is_rule"), F.col("key")).alias("rule")), "rank").alias("_hit")))
    return urls.join(decided, ["host", "path"], "left").select(
        *put_back(names, "host", "path", "rule", "verdict"), "host", "path", F.col("_hit.rule").alias("rule"),
        F.coalesce("_hit.verdict", F.lit("allow")).alias("verdict"))

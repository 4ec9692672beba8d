"""URL filters: rules for hosts and paths, and long lists of single URLs.

A list may have billions of URLs.  A blocked Bloom filter takes under two bytes
for each: a URL sets a few bits of one 64-bit block.  A small filter is sent to
every task, and a larger one is dealt to them by block.  Pages that fit no
listed URL there are clean for certain, and only the rest meet the list itself
in an exact join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewhouse.llm.exact_dedup import LOWER, UPPER
from reviewhouse.session import staged

#: Bits that a URL sets in its block, and URLs for each block that a filter is made for.
BITS, URLS_PER_BLOCK = 4, 5
#: Blocks of a filter that is sent to every task, at most: 2 MB.
SENT_BLOCKS = 1 << 17
PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)"


def host(url: Column) -> Column:
    """What follows the first :// up to a slash, question mark or hash, in lower case."""
    return F.translate(F.coalesce(F.regexp_extract(url, PARTS, 1), F.lit("")), UPPER, LOWER)


def path(url: Column) -> Column:
    return F.coalesce(F.regexp_extract(url, PARTS, 2), F.lit(""))


def canonical(url: Column) -> Column:
    """One spelling for the URLs of a page: without scheme, www, fragment, final
    slash and campaign parameters."""
    query = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^[^?#]*\?([^#]*)", 1)
    query = F.regexp_replace(query, r"(?s)(^|&)(utm_[^&]*|ref=[^&]*|fbclid=[^&]*|gclid=[^&]*)(?=&|\z)", "")
    return F.concat_ws("?", F.concat(F.regexp_replace(host(url), r"^www\.", ""), F.regexp_replace(path(url), r"/+\z", "")),
                       F.nullif(F.regexp_replace(query, r"^&", ""), F.lit("")))


def first_rule(rules: list[tuple[str, str, str]], host: Column, path: Column) -> Column:
    """(rule, verdict) of the longest of the (verdict, host, path) rules that
    fits, else NULL.  A rule fits its host and all hosts below it."""
    fitting = F.lit(None)
    for verdict, domain, start in sorted(rules, key=lambda rule: len(rule[1] + rule[2])):
        fits = ((host == domain) | host.endswith(f".{domain}")) & path.startswith(start)
        fitting = F.when(fits, F.struct(F.lit(domain + start).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(fitting)
    return fitting


def _bits(key: Column) -> Column:
    """The bits that a URL sets in its block."""
    spread, bits = F.xxhash64(F.lit("bits"), key), F.lit(0).cast("long")
    for k in range(BITS):
        place = F.shiftrightunsigned(spread, 6 * k).bitwiseAND(63).cast("int")
        bits = bits.bitwiseOR(F.call_function("shiftleft", F.lit(1).cast("long"), place))
    return bits


def filter_blocks(urls: int) -> int:
    """Blocks for so many URLs: a power of two that gives each block URLS_PER_BLOCK of them at most."""
    return 1 << (urls // URLS_PER_BLOCK).bit_length()


def bloom_filter(keys: DataFrame, blocks: int) -> DataFrame:
    """(block, bits) of the distinct strings in ``keys`` (key)."""
    return (keys.groupBy(F.pmod(F.xxhash64("key"), F.lit(blocks)).alias("block"))
            .agg(F.bit_or(_bits(F.col("key"))).alias("bits")))


def judged(pages: DataFrame, listed: DataFrame, rules: list[tuple[str, str, str]],
           sent_blocks: int = SENT_BLOCKS) -> DataFrame:
    """(page_id, host, path, rule, verdict, listed) for every row of ``pages`` (page_id, url).

    The longest fitting rule decides.  Without one, a page is blocked if its
    canonical URL is that of a URL in ``listed`` (url), and allowed otherwise.
    A URL that is NULL or has no :// has an empty host and path, fits no rule
    and is never listed.  Repeated rows are judged alike.
    """
    key = canonical(F.col("url"))
    keys = staged(listed.where(host(F.col("url")) != "").select(key.alias("key")).distinct(), "listed-urls")
    blocks = filter_blocks(keys.count())
    sieve = bloom_filter(keys, blocks)
    if blocks <= sent_blocks:
        sieve = F.broadcast(sieve)
    urls = pages.select("page_id", host(F.col("url")).alias("host"), path(F.col("url")).alias("path"), key.alias("url_key"))
    urls = urls.withColumn("found", first_rule(rules, F.col("host"), F.col("path")))
    sifted = (urls.where("host != ''").withColumn("url_block", F.pmod(F.xxhash64("url_key"), F.lit(blocks)))
              .join(sieve, F.col("url_block") == F.col("block"), "left"))
    possible = F.coalesce(F.col("bits").bitwiseAND(_bits(F.col("url_key"))) == _bits(F.col("url_key")), F.lit(False))
    columns = ["page_id", "host", "path", "found"]
    clean = (sifted.where(~possible).select(*columns).unionByName(urls.where("host = ''").select(*columns))
             .withColumn("listed", F.lit(False)))
    checked = (sifted.where(possible).join(keys, F.col("url_key") == F.col("key"), "left")
               .select(*columns, F.col("key").isNotNull().alias("listed")))
    return clean.unionByName(checked).select(
        "page_id", "host", "path", "found.rule",
        F.coalesce("found.verdict", F.when(F.col("listed"), "block").otherwise("allow")).alias("verdict"), "listed")

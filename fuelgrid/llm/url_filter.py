"""Blocks and allows URLs by listed sites and paths, with a Bloom filter before an exact join.

A listing entry is a canonical URL such as `example.net/en/`: a host, which stands for its subdomains
too, and the beginning of a path. A URL's own canonical prefixes are looked up in a blocked Bloom
filter, where all bits of an entry lie in one 64-bit block. Only the prefixes that pass are joined with
the listing, which removes the false positives. Everything is a native Spark expression.
"""

from __future__ import annotations

import string
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Most blocks of the filter, 1 MB in all. A listing of over two million entries lets more false positives pass.
MOST_BLOCKS = 1 << 17

#: Rules that come before any listing: canonical URL and verdict.
RULES = (("net/", "block"), ("example.net/en/", "allow"), ("example.com/de/", "block"), ("org/fr/", "allow"))

#: Words in host names of advertising, gambling, adult and spam sites.
UNWANTED_WORDS = ("ads", "adult", "bet", "bets", "casino", "pills", "poker", "porn", "spam", "xxx")


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host, with A-Z lower-cased, and path of a URL; both empty where it is null or has no `://`."""
    pattern = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    host = F.translate(F.regexp_extract(url, pattern, 1), string.ascii_uppercase, string.ascii_lowercase)
    path = F.regexp_extract(url, pattern, 2)
    return F.coalesce(host, F.lit("")), F.coalesce(path, F.lit(""))


def _bits(key: Column) -> Column:
    """Four bits of a 64-bit block."""
    h = F.xxhash64(key, F.lit(1))
    one = F.lit(1).cast("long")
    picked = [F.call_function("shiftleft", one, F.shiftrightunsigned(h, 6 * k).bitwiseAND(63).cast("int")) for k in range(4)]
    return reduce(lambda a, b: a.bitwiseOR(b), picked)


def _block(key: Column, blocks: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(blocks)).cast("int")


def bloom_filter(listing: DataFrame, blocks: int) -> DataFrame:
    """One row with the filter: an array of `blocks` longs."""
    used = listing.groupBy(_block(F.col("entry"), blocks).alias("block")).agg(F.bit_or(_bits(F.col("entry"))).alias("bits"))
    every = listing.sparkSession.range(blocks).select(F.col("id").cast("int").alias("block"))
    full = every.join(used, "block", "left").select(F.struct("block", F.coalesce("bits", F.lit(0).cast("long")).alias("bits")).alias("b"))
    return full.agg(F.transform(F.array_sort(F.collect_list("b")), lambda b: b["bits"]).alias("filter"))


def judge_urls(urls: DataFrame, listing: DataFrame, url_col: str = "url") -> DataFrame:
    """Adds host, path and `match` to every row, in place of columns of these names.

    `listing` has (entry, verdict, rank). `match` is the entry that fits the URL: that of the lowest
    rank, then the longest, or null. Null URLs and those without `://` match nothing. An empty path
    counts as `/`, except for entries of rank 0, which take the path as it is written. Repeated rows each
    get their URL's verdict.
    """
    host, path = url_parts(F.col(url_col))
    size = listing.agg(F.count("*"), F.collect_set(F.length(F.substring_index("entry", "/", 1)) - F.length("entry"))).first()
    blocks = 1
    while blocks < min(size[0] / 4, MOST_BLOCKS):
        blocks *= 2
    lengths = F.array(*(F.lit(-n) for n in sorted(size[1]))) if size[1] else F.array().cast("array<int>")
    rows = urls.drop("host", "path", "match").withColumns({"host": host, "path": path})
    labels = F.split("host", r"\.")
    sites = F.transform(labels, lambda _, i: F.array_join(F.slice(labels, i + 1, F.size(labels)), "."))
    bare = (F.col("path") == "") & (F.col("host") != "")
    asked = F.when(bare, "/").otherwise(F.col("path"))
    starts = F.transform(F.filter(lengths, lambda n: n <= F.length(asked)), lambda n: F.substring(asked, F.lit(1), n))
    prefixes = F.array_distinct(F.flatten(F.transform(sites, lambda s: F.transform(starts, lambda p: F.concat(s, p)))))
    bits = bloom_filter(listing, blocks).scalar()
    keys = rows.select("host", "path", bare.alias("bare"), prefixes.alias("keys")).withColumn("filter", bits)
    passed = F.filter("keys", lambda k: F.get("filter", _block(k, blocks)).bitwiseAND(_bits(k)) == _bits(k))
    possible = keys.select("host", "path", "bare", F.explode(passed).alias("entry")).distinct()
    hits = possible.join(listing, "entry").where("rank > 0 or not bare")
    best = hits.groupBy("host", "path").agg(F.min_by(F.struct("entry", "verdict", "rank"), F.struct("rank", -F.length("entry"), "entry")).alias("match"))
    return rows.join(best, ["host", "path"], "left").select(*urls.drop("host", "path", "match").columns, "host", "path", "match")


def unwanted_sites(urls: DataFrame, url_col: str = "url") -> DataFrame:
    """The sites among the URLs whose host name has an unwanted word, as listing entries."""
    host, _ = url_parts(F.col(url_col))
    words = F.split("host", r"[.-]")
    return urls.select(host.alias("host")).distinct().where(F.arrays_overlap(words, F.array(*map(F.lit, UNWANTED_WORDS)))).select(F.concat("host", F.lit("/")).alias("entry"))


def page_verdicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Judges the URLs of the `pages` table by the rules, then by its unwanted sites."""
    pages = spark.read.parquet(f"{source_dir}/pages.parquet").select("page_id", "url")
    rules = spark.createDataFrame([(*r, 0) for r in RULES], "entry string, verdict string, rank int")
    listing = rules.unionAll(unwanted_sites(pages).select("entry", F.lit("block"), F.lit(1)))
    judged = judge_urls(pages, listing)
    return judged.select(
        "page_id", "host", "path",
        F.when(F.col("match.rank") == 0, F.col("match.entry")).alias("rule"),
        F.coalesce("match.verdict", F.lit("allow")).alias("verdict"),
    )

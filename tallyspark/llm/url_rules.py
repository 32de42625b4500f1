"""Judge URLs by a list of allowed and blocked sites and folders.

A rule names a host and the beginning of a path. It fits the host itself and all its subdomains, for
paths that begin as the rule's does; of several fitting rules the longest decides, and of equal ones
the block. URLs that no rule fits are allowed.

Lists can hold many millions of rules, and most URLs meet none of them. So each URL's possible rule keys
first pass a blocked Bloom filter of the list: one 64-byte block a key, one bit in each of its eight words.
The few keys that pass are joined with the list, which removes those that only looked listed. The
filter has a fixed greatest size; longer lists let more keys through to the join, with equal results.

A null URL, or one without ``://``, has an empty host and path. Rules without a host or verdict are ignored,
and a rule without a path covers the whole host. Repeated URLs and rules are judged alike, and an empty table
or list is fine.
"""

from __future__ import annotations

import string

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyspark.functions.shipping import ship_by_value
from tallyspark.session import stable_checkpoint

WORDS = 8
RULES_PER_BLOCK = 32  # 16 bits a rule
MAX_BLOCKS = 1 << 20  # 64 MB


def _lower(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def split_url(url: Column) -> tuple[Column, Column]:
    """(host, path) of a URL; A-Z in the host are lower-cased."""
    rest = F.coalesce(F.regexp_extract(url, r"(?s)^.*?://(.*)$", 1), F.lit(""))
    part = lambda n: F.regexp_extract(rest, r"^([^/?#]*)([^?#]*)", n)
    return _lower(part(1)), part(2)


def _hashed(df: DataFrame, blocks: int) -> DataFrame:
    """``df`` with the filter block of its column ``key``, and the bits that the key sets there, six a word."""
    return df.withColumns({"block": F.pmod(F.xxhash64("key"), F.lit(blocks)), "bits": F.xxhash64("key", F.lit(WORDS))})


def _bloom_filter(rules: DataFrame, blocks: int) -> np.ndarray:
    """The filter as an array of (blocks, 8) words, put together in the cluster."""
    word = lambda k: F.expr(f"bit_or(shiftleft(1L, cast(shiftright(bits, {6 * k}) & 63 as int)))").alias(f"w{k}")
    rows = _hashed(rules, blocks).groupBy("block").agg(*[word(k) for k in range(WORDS)]).toArrow()
    out = np.zeros((blocks, WORDS), np.int64)
    out[rows["block"].to_numpy()] = np.stack([rows[f"w{k}"].to_numpy() for k in range(WORDS)], axis=1)
    return out


def maybe_listed(keys: DataFrame, rules: DataFrame) -> DataFrame:
    """The rows of ``keys`` whose ``key`` may be the ``key`` of a rule: all that are, and few others."""
    blocks = min(rules.count() // RULES_PER_BLOCK + 1, MAX_BLOCKS)
    shared = keys.sparkSession.sparkContext.broadcast(_bloom_filter(rules, blocks))

    def passes(block: pa.Array, bits: pa.Array) -> pa.Array:
        places = bits.to_numpy(zero_copy_only=False)[:, None] >> (6 * np.arange(WORDS)) & 63
        return pa.array((shared.value[block.to_numpy(zero_copy_only=False)] >> places & 1).all(axis=1))

    return _hashed(keys, blocks).where(F.arrow_udf(passes, "boolean")("block", "bits")).drop("block", "bits")


def _keys(labels: int, lengths: list[int]) -> Column:
    """The keys of a URL (label, path) for its last ``labels`` labels and each path length."""
    site = F.when(F.size("label") >= labels, F.array_join(F.slice("label", -labels, labels), "."))
    within = F.filter(F.lit(lengths), lambda n: n <= F.length("path"))
    return F.transform(within, lambda n: F.concat(site, F.substr("path", F.lit(1), n)))


def judge_urls(pages: DataFrame, rules: DataFrame, name: str = "judged") -> DataFrame:
    """``pages`` with a column ``name`` of (host, path, rule, verdict) for their ``url``.

    ``rules`` has host, path and verdict (``allow`` or ``block``). The columns of ``pages`` are staged, so
    leave out long ones.
    """
    rules = stable_checkpoint(rules.where("host is not null and verdict is not null").select(
        _lower(F.col("host")).alias("host"), F.coalesce("path", F.lit("")).alias("path"), "verdict")
        .groupBy("host", "path").agg(F.max("verdict").alias("verdict")).withColumn("key", F.concat("host", "path")))
    host, path = split_url(F.col("url"))
    urls = stable_checkpoint(pages.select(F.struct("*").alias("page"), F.monotonically_increasing_id().alias("row"), host.alias("host"), path.alias("path")))
    # A URL can only meet rules with as many labels and path characters as some rule has; no host or path is long, so these sizes are few.
    sizes = rules.groupBy(F.size(F.split("host", r"\.")).alias("labels")).agg(F.collect_set(F.length("path")).alias("lengths")).collect()
    keys = [_keys(s["labels"], sorted(s["lengths"])) for s in sizes]
    if keys:
        possible = urls.where("host != ''").withColumn("label", F.split("host", r"\.")).select("row", F.explode(F.concat(*keys)).alias("key")).where("key is not null")
        length = F.length("key")
        found = (maybe_listed(possible, rules).join(rules, "key").groupBy("row")
                 .agg(F.max(F.struct(length.alias("length"), F.length("host").alias("host"), "verdict", "key")).alias("best")))
        urls = urls.join(found, "row", "left")
    else:
        urls = urls.withColumn("best", F.lit(None).cast("struct<verdict:string,key:string>"))
    return urls.select("page.*", F.struct("host", "path", F.col("best.key").alias("rule"), F.coalesce("best.verdict", F.lit("allow")).alias("verdict")).alias(name))


ship_by_value(__name__)

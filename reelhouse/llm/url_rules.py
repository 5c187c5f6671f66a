"""Allow or block URLs by a list of canonical URL prefixes, of any length.

A listed entry is a host and the start of a path, such as ``example.com/en/``.
It holds for its host and all subdomains; of several that fit, the longest
wins.  A URL has few prefixes that an entry could equal: its host without
leading labels, each followed by the starts of its path that are as long as
some listed path.

1. A blocked Bloom filter of the entries, one 64-bit word per block, is folded
   into the scan.  Most URLs outside the list end there, without a shuffle.
2. What passes is looked up in the list by an exact hash join, which removes
   the filter's false positives.  URLs with the same possible entries are
   looked up once, so a popular host costs one row per task.

The filter has at most ``FILTER_WORDS`` words, whatever the length of the
list: a longer list lets more URLs through to the join, with the same result.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.llm.arrow import whole_row

FILTER_WORDS = 1 << 15  # 256 kB; about 130,000 entries at 16 bits each
KEY_BITS = 4  # bits that an entry sets in its word
SALTS = 32  # parts that URLs with equal possible entries are dealt over


def url_host(url: Column) -> Column:
    """What stands between the first ``://`` and the next ``/``, ``?`` or ``#``, with A-Z in lower case;
    empty for null and without ``://``."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``; empty for null and without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _word_and_bits(entry: Column, words: int) -> tuple[Column, Column]:
    """The filter word that belongs to an entry, and the bits that the entry sets in it."""
    code = F.xxhash64(entry)
    one = F.lit(1).cast("long")
    bits = [F.call_function("shiftleft", one, F.shiftrightunsigned(code, 40 + 6 * i).bitwiseAND(63).cast("int"))
            for i in range(KEY_BITS)]
    return code.bitwiseAND(words - 1).cast("int"), reduce(Column.bitwiseOR, bits)


def entry_filter(entries: DataFrame, most_words: int = FILTER_WORDS) -> Callable[[Column], Column]:
    """A Bloom filter of column ``entry``: a condition that holds for every entry, and for little else."""
    words = min(most_words, 1 << (max(64, entries.count() // 4) - 1).bit_length())
    word, bits = _word_and_bits(F.col("entry"), words)
    filled = dict(entries.groupBy(word.alias("word")).agg(F.bit_or(bits)).collect())  # at most ``words`` rows
    table = F.split(F.lit(",".join(str(filled.get(w, 0)) for w in range(words))), ",").cast("array<bigint>")

    def passes(entry: Column) -> Column:
        word, bits = _word_and_bits(entry, words)
        return F.get(table, word).bitwiseAND(bits) == bits

    return passes


def url_prefixes(host: Column, path: Column, lengths: list[int]) -> Column:
    """What an entry for this URL could be: each end of the host with each start of the path of a given length."""
    labels = F.split(host, r"\.")
    hosts = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    fitting = F.filter(F.array(*[F.lit(n) for n in lengths]), lambda n: n <= F.length(path))
    starts = F.transform(fitting, lambda n: F.substring(path, F.lit(1), n))
    return F.flatten(F.transform(hosts, lambda h: F.transform(starts, lambda p: F.concat(h, p))))


def judge_urls(df: DataFrame, url: str, rules: DataFrame, otherwise: str = "allow",
               filter_words: int = FILTER_WORDS) -> DataFrame:
    """``df`` with ``host``, ``path``, the ``rule`` that decides each URL, and its ``verdict``.

    ``rules`` has the columns host, path and verdict.  Of repeated entries the
    greatest verdict counts, so ``block`` beats ``allow``; entries with a null do
    not count.  Of fitting entries of equal length, the one with the longer host
    wins.  URLs that no entry fits get the verdict ``otherwise`` and a null rule;
    so do null URLs and those without ``://``, whose host and path are empty.
    The new columns replace input columns of the same names.  Every row stays,
    repeated ones too.
    """
    entries = (rules.dropna(subset=["host", "path", "verdict"]).groupBy(F.concat("host", "path").alias("entry"))
               .agg(F.max("verdict").alias("verdict"), F.max(F.length("host")).alias("host_length")))
    lengths = sorted(n for n, in rules.dropna(subset=["path"]).select(F.length("path")).distinct().collect())
    listed = entry_filter(entries, filter_words)

    kept = df.select(*[F.col(f"`{c}`") for c in df.columns if c.lower() not in ("host", "path", "rule", "verdict")])
    seen = df.select(whole_row(kept).alias("row"), url_host(F.col(url)).alias("host"), url_path(F.col(url)).alias("path"))
    seen = seen.withColumn("possible", F.filter(url_prefixes(F.col("host"), F.col("path"), lengths), listed))
    passed = F.size("possible") > 0
    unlisted = seen.where(~passed).select("row.*", "host", "path", F.lit(None).cast("string").alias("rule"),
                                          F.lit(otherwise).alias("verdict"))

    decided = (seen.where(passed).select("possible").distinct()
               .select("possible", F.explode("possible").alias("entry"))
               .join(entries, "entry").groupBy("possible")
               .agg(F.max(F.struct(F.length("entry"), "host_length", "entry", "verdict")).alias("best"))
               .select("possible", "best.entry", "best.verdict", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))).alias("salt")))
    looked_up = (seen.where(passed).withColumn("salt", F.pmod(F.xxhash64("row"), F.lit(SALTS)).cast("int"))
                 .join(decided, ["possible", "salt"], "left")
                 .select("row.*", "host", "path", F.col("entry").alias("rule"),
                         F.coalesce("verdict", F.lit(otherwise)).alias("verdict")))
    return unlisted.unionByName(looked_up)


def rule_list(spark: SparkSession, rules: list[tuple[str, str, str]]) -> DataFrame:
    """Rules written down as (verdict, host, path), as a table for ``judge_urls``."""
    rows = F.array(*[F.struct(*[F.lit(v).alias(n) for v, n in zip(r, ("verdict", "host", "path"))]) for r in rules])
    return spark.range(1).select(F.inline(rows))

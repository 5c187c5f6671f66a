"""URL rules, against a loop over all rules for every URL."""

from __future__ import annotations

import random
import re

from pyspark.sql import functions as F

from reelhouse.llm.url_rules import entry_filter, judge_urls, rule_list

RULES = [("allow", "com", "/"), ("block", "ads.com", "/x/"), ("allow", "www.ads.com", "/x/"), ("block", "org", ""), ("block", "ads.com", "/y"),
         ("allow", "ads.com", "/y"), ("block", "é.net", "/é")]


def _expected(url: str | None, rules: list[tuple]) -> tuple:
    found = re.match(r"(?s).*?://([^/?#]*)([^?#]*)", url or "")
    host, path = found.groups() if found else ("", "")
    host = "".join(c.lower() if "A" <= c <= "Z" else c for c in host)
    fit = [(len(h + p), len(h), h + p, v) for v, h, p in rules if f".{host}".endswith(f".{h}") and path.startswith(p)]
    return (host, path, *(max(fit)[2:] if fit else (None, "allow")))


def _judged(spark, urls: list, rules: list[tuple], **options) -> None:
    df = spark.createDataFrame(list(enumerate(urls)), "id long, url string").withColumn("rule", F.lit("own"))
    got = {r.id: (r.host, r.path, r.rule, r.verdict) for r in judge_urls(df, "url", rule_list(spark, rules), **options).collect()}
    assert [got[n] for n in range(len(urls))] == [_expected(u, rules) for u in urls]


def test_verdicts(spark):
    rng = random.Random(4)
    hosts = ["com", "ads.com", "www.ads.com", "a.WWW.Ads.com", "bads.com", "x.org", "é.net", "É.net", "", ".com", "com:80", "a..com"]
    paths = ["", "/", "/x/", "/x", "/y", "/yes?a=/x/", "#/x/", "/é/1", "/\n", "?://ads.com/x/"]
    urls = [None, "", "com/", "://", "://com", "x://y://com/", *[f"http://{rng.choice(hosts)}{rng.choice(paths)}" for _ in range(400)]]
    _judged(spark, urls + ["https://ads.com/x/1"] * 500, RULES)


def test_full_filter_changes_nothing(spark):
    rules = [("block" if n % 3 else "allow", f"h{n}.net", f"/{'p' * (n % 7)}") for n in range(3000)]
    urls = [f"http://www.h{n}.net/{'p' * (n % 5)}/q" for n in range(0, 6000, 7)]
    _judged(spark, urls, rules, filter_words=2)


def test_filter_passes_all_entries_and_few_others(spark):
    entries = spark.range(5000).select(F.concat(F.lit("e"), "id").alias("entry"))
    listed = entry_filter(entries)
    assert entries.where(~listed(F.col("entry"))).count() == 0
    others = spark.range(20_000).select(F.concat(F.lit("o"), "id").alias("entry"))
    assert others.where(listed(F.col("entry"))).count() < 1000


def test_nothing_to_judge_and_no_rules(spark):
    urls = spark.createDataFrame([(1, "http://a.com/")], "id long, url string")
    none = spark.createDataFrame([], "verdict string, host string, path string")
    assert [r.verdict for r in judge_urls(urls, "url", none).collect()] == ["allow"]
    assert judge_urls(urls.limit(0), "url", rule_list(spark, RULES)).count() == 0

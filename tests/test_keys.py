"""Gap-free ordered keys: exactly 1..N in order, under any partitioning and skew."""

from __future__ import annotations

import datetime as dt
import re

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from reelhouse.operators.keys import key_partitions, with_sequence_key
from reelhouse.plans import analytics, gold, silver
from reelhouse.streaming import feed


@pytest.mark.parametrize("partitions", [1, 3, 8, 50])
def test_keys_equal_a_global_row_number(spark, partitions):
    # one hot key holding a third of the rows, identical copies and NULL keys
    rows = [(7, 1, float(i % 3)) for i in range(300)] + [(i % 50, i, None) for i in range(600)]
    rows += [(None, 5, 1.0)] * 20 + [(3, 3, 3.0)] * 80
    df = spark.createDataFrame(rows, "a int, b int, c double").repartition(7)
    keyed = with_sequence_key(df, "k", ["a", "b", "c"], partitions)
    got = sorted((r.k, r.a, r.b, r.c) for r in keyed.collect())
    assert [g[0] for g in got] == list(range(1, len(rows) + 1))
    order = Window.orderBy(F.col("a").asc_nulls_first(), F.col("b").asc_nulls_first(), F.col("c").asc_nulls_first())
    want = sorted((r.k, r.a, r.b, r.c) for r in df.withColumn("k", F.row_number().over(order)).collect())
    assert [g[1:] for g in got] == [w[1:] for w in want]


def test_rating_keys_and_summaries(spark):
    bronze = spark.createDataFrame([(2, 10, 5.0, "86400"), (1, 20, None, "n/a"), (1, 10, 3.5, "60"),
                                    (1, 10, 4.0, "0")],
                                   "userId bigint, movieId bigint, rating double, timestamp string")
    ratings = silver.silver_ratings(bronze, 2)
    got = {(r.userId, r.movieId, r.rating): r.rating_id for r in ratings.collect()}
    assert got == {(2, 10, 5.0): 4, (1, 20, None): 3, (1, 10, 3.5): 2, (1, 10, 4.0): 1}
    facts = gold.fact_ratings(ratings)
    users = {r.userId: tuple(r)[1:] for r in gold.dim_user(facts).collect()}
    t0, t60, tday = dt.datetime(1970, 1, 1), dt.datetime(1970, 1, 1, 0, 1), dt.datetime(1970, 1, 2)
    assert users == {1: (3, 3.75, t0, t60), 2: (1, 5.0, tday, tday)}
    movies = {r.movieId: tuple(r)[1:] for r in gold.fact_movie(facts).collect()}
    assert movies == {10: (3, 4.17, t0, tday), 20: (1, None, None, None)}


def test_movie_keys_order_raw_ids_as_integers(spark):
    cols = silver.MOVIE_METADATA_COLUMNS
    ids = ["30000000", "10", "bad", "9", "10", "-3"]
    rows = [tuple(i if c == "id" else ("x" if c == "title" else None) for c in cols) for i in ids]
    bronze = spark.createDataFrame(rows, ", ".join(f"{c} string" for c in cols))
    got = sorted((r.movie_id, r.id) for r in silver.silver_movies(bronze, 3).select("movie_id", "id").collect())
    assert got == [(1, None), (2, None), (3, 9), (4, 10), (5, 10), (6, None)]


def test_numbering_keeps_rows_spread_over_partitions(spark):
    df = spark.range(5000).selectExpr("id % 3 AS a", "id AS b").repartition(6)
    keyed = with_sequence_key(df, "k", ["a", "b"], 6)
    sizes = keyed.rdd.glom().map(len).collect()
    assert len(sizes) >= 4 and max(sizes) < 5000


def test_partitions_for_numbering_grow_with_the_table(spark):
    for rows in (60_000_000, 600_000_000):  # only their size is estimated; rows take over ten times as much when sorted
        assert rows * 8 / key_partitions(spark.range(rows)) <= 16 << 20


def test_partitions_for_numbering_a_join_follow_its_tables(spark):
    left, right = (spark.range(60_000_000).withColumnRenamed("id", name) for name in ("a", "b"))
    joined = left.join(right, F.col("a") == F.col("b"))  # only its size is estimated
    assert 60_000_000 * 8 <= key_partitions(joined) * (16 << 20) <= 60_000_000 * 40


@pytest.mark.parametrize("report", [feed.snapshot_rows, analytics.user_rating_sessions])
def test_partitions_for_grouping_grow_with_the_ratings(spark, report):
    ratings = spark.range(600_000_000).selectExpr(  # only their size is estimated
        "id AS userId", "id AS movieId", "3.5D AS rating", "id AS timestamp",
        "timestampadd(SECOND, id, timestamp_ntz'2015-01-01') AS rating_date")
    plan = report(ratings)._jdf.queryExecution().executedPlan().toString()
    parts = [int(n) for n in re.findall(r"hashpartitioning\(.*?, (\d+)\)", plan)]
    assert parts and min(parts) * (16 << 20) >= 600_000_000 * 8

"""Reports without a reference SQL, checked against brute force or their stated bounds."""

from __future__ import annotations

import itertools
import math
import re

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from reelhouse.operators.topk import top_k_per_group
from reelhouse.plans import analytics, people
from reelhouse.plans.layers import Layers


@pytest.fixture(scope="module")
def layers(spark, sf001):
    return Layers(spark, sf001)


def test_approx_distinct_raters_bounds(layers):
    exact = {r.movieId: r.n for r in layers.typed_ratings.groupBy("movieId").agg(
        F.countDistinct("userId").alias("n")).collect()}
    got = {r.movieId: r.raters for r in analytics.approx_distinct_raters(layers.typed_ratings).collect()}
    assert set(got) == set(exact)
    for m, n in exact.items():
        assert got[m] == n if n <= 100 else abs(got[m] - n) <= 0.05 * n


def test_only_much_rated_movies_get_a_sketch(spark):
    ratings = spark.range(9000).selectExpr("id % 4500 AS userId", "1L AS movieId").union(spark.range(30).selectExpr("id % 7", "2L"))
    assert sorted(map(tuple, analytics.approx_distinct_raters(ratings).collect())) == [(1, 4500), (2, 7)]
    much, few = sorted(map(tuple, analytics.approx_distinct_raters(ratings, exact_below=1000).collect()))
    assert abs(much[1] - 4500) <= 225 and few == (2, 7)


def test_approx_heavy_hitters_bounds(layers):
    r = layers.typed_ratings
    n = r.count()
    exact = {x.movieId: x.c for x in r.groupBy("movieId").agg(F.count(F.lit(1)).alias("c")).collect()}
    got = {x.movieId: x.ratings for x in analytics.approx_heavy_hitter_movies(r).collect()}
    assert {m for m, c in exact.items() if c >= 0.01 * n} <= set(got)
    assert all(exact[m] >= 0.009 * n and abs(got[m] - exact[m]) <= 0.001 * n for m in got)


def test_approx_median_positions(layers):
    r = layers.typed_ratings.where(F.col("rating").isNotNull())
    values = {}
    for x in r.select("movieId", "rating").collect():
        values.setdefault(x.movieId, []).append(x.rating)
    for x in analytics.approx_rating_median(r).collect():
        vals = sorted(values[x.movieId])
        n = len(vals)
        target = math.ceil(n / 2)
        tol = max(1, 0.01 * n)
        positions = [i + 1 for i, v in enumerate(vals) if v == x.median_rating]
        assert any(abs(p - target) <= tol for p in positions), (x.movieId, x.median_rating)


def test_approx_user_activity_quantiles(layers):
    counts = sorted(x.c for x in layers.typed_ratings.groupBy("userId").agg(
        F.count(F.lit(1)).alias("c")).collect())
    users = len(counts)
    got = {x.p: x.ratings_per_user for x in analytics.approx_user_activity_quantiles(layers.typed_ratings).collect()}
    assert sorted(got) == [0.5, 0.9, 0.99, 0.999]
    for p, v in got.items():
        target = math.ceil(p * users)
        ranks = [i + 1 for i, c in enumerate(counts) if c == v]
        assert any(abs(rk - target) <= 0.01 * users for rk in ranks), (p, v)


def test_user_sample_keeps_whole_users(layers):
    raw = layers.raw("ratings")
    a = analytics.sample_ratings_by_user(raw, 0.2, seed=7)
    b = analytics.sample_ratings_by_user(raw, 0.2, seed=7)
    assert sorted(tuple(r) for r in a.collect()) == sorted(tuple(r) for r in b.collect())
    taken = a.select("userId").distinct()
    assert a.count() == raw.join(taken, "userId", "left_semi").count()
    users = raw.select("userId").distinct().count()
    k = taken.count()
    assert abs(k - 0.2 * users) <= 4 * math.sqrt(users * 0.2 * 0.8)


def test_top_k_matches_a_plain_window(spark):
    rows = [(g % 3, i, (i * 7919) % 101) for g in range(3) for i in range(400)] + [(9, i, 5) for i in range(50)]
    df = spark.createDataFrame(rows, "g int, id int, v int")
    order = [F.col("v").desc(), F.col("id").asc()]
    got = sorted(tuple(r) for r in top_k_per_group(df, ["g"], order, 10, salt_cols=["id"], salt_buckets=8).collect())
    want = sorted(tuple(r) for r in df.withColumn("rank", F.row_number().over(
        Window.partitionBy("g").orderBy(*order)).cast("int")).where("rank <= 10").collect())
    assert got == want


def test_components_match_union_find(layers):
    cast = layers.cast.select("id", "person_id").collect()
    parent = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x
    for r in cast:
        if r.person_id is not None:
            parent.setdefault(r.person_id, r.person_id)
    by_film = {}
    for r in cast:
        if r.person_id is not None and r.id is not None:
            by_film.setdefault(r.id, []).append(r.person_id)
    for members in by_film.values():
        for m in members[1:]:
            a, b = find(members[0]), find(m)
            if a != b:
                parent[max(a, b)] = min(a, b)
    groups = {}
    for p in parent:
        groups.setdefault(find(p), []).append(p)
    want = {p: (min(g), len(g)) for g in groups.values() for p in g}
    got = {r.person_id: (r.component_id, r.component_size)
           for r in people.cast_collaboration_components(layers.cast).collect()}
    assert got == want


def test_collections_read_raw_dicts(spark):
    from reelhouse.plans import gold, silver
    cols = silver.MOVIE_METADATA_COLUMNS
    cells = ["{'id': 10, 'name': \"Saga's End\", 'poster_path': None, 'backdrop_path': None}",
             "{'id': 10, 'name': \"Saga's End\", 'poster_path': '/a.jpg', 'backdrop_path': None}",
             "{'id': 11, 'name': 'cut", None, "[]", "{'name': 'no id'}"]
    rows = [tuple(str(i) if c == "id" else (cell if c == "belongs_to_collection" else None) for c in cols)
            for i, cell in enumerate(cells, start=1)]
    bronze = spark.createDataFrame(rows, ", ".join(f"{c} string" for c in cols))
    extracted = gold.collection_extracted(silver.with_movie_id(bronze, 2))
    assert sorted(tuple(r) for r in extracted.collect()) == [(1, 10, "Saga's End"), (2, 10, "Saga's End")]
    assert [tuple(r) for r in gold.dim_collection(extracted).collect()] == [(10, "Saga's End")]


def _literal_list(text):
    import ast
    try:
        value = ast.literal_eval(text.strip(" "))
    except (ValueError, SyntaxError):
        return None
    ok = isinstance(value, list) and all(
        isinstance(d, dict) and all(isinstance(k, str) for k in d)
        and all(isinstance(v, (str, int, bool, type(None))) for v in d.values()) for d in value)
    return value if ok else None


def _int_or_none(v):
    return v if isinstance(v, int) and not isinstance(v, bool) else None


def test_collection_summary_matches_brute_force(layers):
    members = {}
    movie_ids = {r.movie_id: r.id for r in layers.movies.select("movie_id", "id").collect()}
    for r in layers.collections.collect():
        if r.collection_id is not None and r.movie_id in movie_ids:
            members.setdefault(r.collection_id, set()).add(r.movie_id)
    links = layers.links.collect()
    per_movie, sums = {}, {}
    for r in layers.typed_ratings.select("movieId", "rating").collect():
        per_movie[r.movieId] = per_movie.get(r.movieId, 0) + 1
        if r.rating is not None:
            s, c = sums.get(r.movieId, (0.0, 0))
            sums[r.movieId] = (s + r.rating, c + 1)
    rated_ids = {lk.tmdbId for lk in links if lk.tmdbId is not None and per_movie.get(lk.movieId)}
    want = {}
    for cid, mids in members.items():
        ids = {movie_ids[m] for m in mids if movie_ids[m] is not None}
        reach = {lk.movieId for lk in links if lk.tmdbId in ids and lk.movieId in per_movie}
        total = sum(sums.get(m, (0.0, 0))[0] for m in reach)
        n = sum(sums.get(m, (0.0, 0))[1] for m in reach)
        mean = None if n == 0 else math.floor(100 * total / n + 0.5 + 1e-9) / 100
        want[cid] = (len(mids), sum(1 for m in mids if movie_ids[m] in rated_ids),
                     sum(per_movie[m] for m in reach), mean)
    got = {r.collection_id: (r.movies, r.rated_movies, r.ratings, r.average_rating)
           for r in analytics.collection_rating_summary(layers.collection_members, layers.links,
                                                        layers.typed_ratings).collect()}
    assert got == want


def test_sessions_chain_across_slices(spark):
    import datetime as dt
    base = dt.datetime(2017, 3, 1, 22, 50)
    times = {1: [base + dt.timedelta(minutes=20 * i) for i in range(20)],          # one long chain over midnight
             2: [base, base + dt.timedelta(minutes=30), base + dt.timedelta(minutes=60, seconds=1)],
             3: [base, base, base + dt.timedelta(hours=5)]}                          # repeated time, then a gap
    rows = [(u, None, 4.0, t) for u, ts in times.items() for t in ts]
    df = spark.createDataFrame(rows, "userId bigint, movieId bigint, rating double, rating_date timestamp_ntz")
    got = sorted(tuple(r) for r in analytics.user_rating_sessions(df).collect())
    want = []
    for u, ts in times.items():
        ts = sorted(ts)
        start, prev, n = ts[0], ts[0], 1
        for t in ts[1:]:
            if t - prev > dt.timedelta(minutes=30):
                want.append((u, start, prev, n))
                start, n = t, 0
            prev, n = t, n + 1
        want.append((u, start, prev, n))
    assert got == sorted(want)


def test_keyword_summary_matches_brute_force(layers):
    pairs = {(r.keyword_id, r.id) for r in layers.keyword_rows.collect()
             if r.keyword_id is not None and r.id is not None}
    links = layers.links.collect()
    per_movie, sums = {}, {}
    for r in layers.typed_ratings.select("movieId", "rating").collect():
        per_movie[r.movieId] = per_movie.get(r.movieId, 0) + 1
        if r.rating is not None:
            s, c = sums.get(r.movieId, (0.0, 0))
            sums[r.movieId] = (s + r.rating, c + 1)
    rated_ids = {lk.tmdbId for lk in links if lk.tmdbId is not None and per_movie.get(lk.movieId)}
    ids_of = {}
    for k, i in pairs:
        ids_of.setdefault(k, set()).add(i)
    want = {}
    for k, ids in ids_of.items():
        reach = {lk.movieId for lk in links if lk.tmdbId in ids and lk.movieId in per_movie}
        total = sum(sums.get(m, (0.0, 0))[0] for m in reach)
        n = sum(sums.get(m, (0.0, 0))[1] for m in reach)
        mean = None if n == 0 else math.floor(100 * total / n + 0.5 + 1e-9) / 100
        want[k] = (len(ids), len(ids & rated_ids), sum(per_movie[m] for m in reach), mean)
    got = {r.keyword_id: (r.movies, r.rated_movies, r.ratings, r.average_rating)
           for r in analytics.keyword_rating_summary(layers.keyword_rows, layers.links, layers.typed_ratings).collect()}
    assert got == want

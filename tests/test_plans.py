"""Plan shape: pruned scans, pushed filters, partial aggregation, no Python on rating paths."""

from __future__ import annotations
from reelhouse.plans import analytics, gold


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_null_filters_reach_the_parquet_scan(spark, sf001):
    plan = _plan(analytics.job_movie_rating_histogram(spark, sf001))
    assert "PushedFilters: [IsNotNull(rating)]" in plan


def test_rating_joins_run_without_python(spark, sf001):
    for df in (analytics.job_genre_rating_summary(spark, sf001), analytics.job_user_genre_affinity(spark, sf001),
               analytics.job_monthly_rating_activity(spark, sf001)):
        assert "EvalPython" not in _plan(df)


def test_rating_summaries_by_film_attribute_number_no_rows(spark, sf001):
    for job in (analytics.job_genre_rating_summary, analytics.job_user_genre_affinity,
                analytics.job_collection_rating_summary, analytics.job_rating_age_profile):
        plan = _plan(job(spark, sf001))
        assert "Scan ExistingRDD" not in plan and "rangepartitioning" not in plan
        assert "overview" not in plan


def test_ratings_stream_past_their_movies(spark):
    facts = spark.createDataFrame([(1, 1, 10, 3.0, None), (2, 1, 11, 4.0, None)],
                                  "rating_id long, userId long, movieId long, rating double, rating_date timestamp_ntz")
    links = spark.createDataFrame([(10, 7)], "movieId long, tmdbId long")
    movies = spark.createDataFrame([(1, 7, "A"), (2, 7, "B")], "movie_id long, id long, title string")
    joined = analytics.ratings_with_movies(facts, links, movies)
    assert sorted((r.rating_id, r.title or "") for r in joined.collect()) == [(1, "A"), (1, "B"), (2, "")]
    assert "ShuffledHashJoin [movieId" in _plan(joined)

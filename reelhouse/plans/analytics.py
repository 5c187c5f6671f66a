"""Reports over the star schema: ratings joined to the catalogue, genre and
company summaries, rating activity over time, and approximate statistics.

Ratings are by far the largest table, and a single movie may hold a large
share of them.  Reports therefore reduce ratings to one row per
ratings-side movie (or per user and movie) with map-side partial
aggregation first, and join those small summaries to catalogue-sized
tables; no report shuffles the rating rows themselves unless its output is
one row per rating.

Functions named ``job_*`` take ``(spark, location)``, build silver from the raw
source tables stored under ``location`` and return the report.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelhouse.functions.lists import cut, int_field, parse_swapped_list
from reelhouse.operators.keys import in_small_partitions, key_partitions
from reelhouse.operators.topk import top_k_per_group
from reelhouse.plans.gold import CURATED_GENRES
from reelhouse.plans.layers import Layers

# ---------------------------------------------------------------- shared building blocks


def link_movies(links: DataFrame, movies: DataFrame) -> DataFrame:
    """Each id-map entry with every silver movie row of its catalogue id.

    A link without a catalogue row keeps one row with NULL movie_id; a
    catalogue id held by several movie rows gives several rows.  Both inputs
    are catalogue-sized, so this is built once and joined to ratings once.
    """
    m = movies.select(F.col("id").alias("_cat_id"), "movie_id", "title")
    joined = links.select("movieId", "tmdbId").join(
        m, (F.col("tmdbId") == F.col("_cat_id")), "left")
    return joined.drop("_cat_id")


def ratings_with_movies(facts: DataFrame, links: DataFrame, movies: DataFrame) -> DataFrame:
    """Each rating with its link's tmdbId and every matching silver movie row.

    Tasks hold their part of the linked movies and stream the ratings past it, which a merge join would sort.
    """
    lm = link_movies(links, movies)
    out = facts.join(lm.hint("shuffle_hash"), "movieId", "left")
    return out.select("rating_id", "userId", "movieId", "rating", "rating_date", "tmdbId",
                      "movie_id", "title")


def per_movie_ratings(ratings: DataFrame) -> DataFrame:
    """Per ratings-side movie: rows, non-NULL ratings and their sum (partial aggregation)."""
    return ratings.groupBy("movieId").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count("rating").alias("rated"),
        F.sum("rating").alias("rating_sum"))


def film_genres(movies: DataFrame) -> DataFrame:
    """(id, genre_id) per catalogue row with a catalogue id, and curated genre of it.

    A film's genres stand in its row, so no key is needed to list each once.
    """
    curated = F.array(*[F.lit(name.lower()) for name in CURATED_GENRES])
    listed = F.filter(parse_swapped_list("genres", ["id", "name"]),
                      lambda e: F.array_contains(curated, F.lower(F.rtrim(cut(e["name"], 200)))))
    ids = F.array_distinct(F.transform(listed, lambda e: int_field(e["id"])))
    return (movies.where(F.col("id").isNotNull()).select("id", F.explode(ids).alias("genre_id"))
            .where(F.col("genre_id").isNotNull()))


def reached_from(links: DataFrame, films: DataFrame) -> DataFrame:
    """``films`` (by catalogue ``id``) once per ratings-side movie that the id map links to them, without the id."""
    return links.select("movieId", F.col("tmdbId").alias("id")).join(films, "id").drop("id").distinct()


def _mean_from_parts(total, count, digits: int | None = 2):
    mean = F.when(count > 0, total / count)
    return F.round(mean, digits) if digits is not None else mean


def genre_rating_summary(ratings: DataFrame, links: DataFrame, movies: DataFrame) -> DataFrame:
    """Per curated genre: rated movies, ratings and their rounded mean.

    A rating reaches a genre through its movieId; counting each
    (genre, movieId) once counts each rating once per genre even when
    several catalogue rows share the catalogue id.
    """
    films = film_genres(movies)
    rated_ids = rated_catalogue_ids(ratings, links)
    movie_counts = (films.join(rated_ids, F.col("id") == F.col("rated_id"))
                    .groupBy("genre_id").agg(F.count(F.lit(1)).alias("movies")))
    sums = (reached_from(links, films).join(per_movie_ratings(ratings), "movieId").groupBy("genre_id").agg(
        F.sum("rows").alias("ratings"), F.sum("rated").alias("rated"), F.sum("rating_sum").alias("rating_sum")))
    out = sums.join(movie_counts, "genre_id")
    return out.select("genre_id", F.col("movies").cast("bigint"), F.col("ratings").cast("bigint"),
                      _mean_from_parts(F.col("rating_sum"), F.col("rated")).alias("average_rating"))


def user_genre_affinity(ratings: DataFrame, links: DataFrame, movies: DataFrame) -> DataFrame:
    """Per user and curated genre: ratings and their exact mean.

    Each rating joins the distinct genres of its movieId (a catalogue-sized
    map, broadcast when its measured size allows), so it counts once per
    genre; one aggregation with map-side combining then shuffles at most one
    row per (user, genre) and task.
    """
    joined = ratings.select("userId", "movieId", "rating").join(reached_from(links, film_genres(movies)), "movieId")
    sums = joined.groupBy("userId", "genre_id").agg(
        F.count(F.lit(1)).alias("ratings"), F.count("rating").alias("rated"),
        F.sum("rating").alias("rating_sum"))
    return sums.select("userId", "genre_id", F.col("ratings").cast("bigint"),
                       _mean_from_parts(F.col("rating_sum"), F.col("rated"), None).alias("average_rating"))


def collection_rating_summary(members: DataFrame, links: DataFrame, ratings: DataFrame) -> DataFrame:
    """Per collection: catalogue movies, rated movies, ratings and their rounded mean.

    ``members`` has the catalogue ``id`` and ``collection_id`` of each catalogue row.
    A rating reaches a collection through its movieId, the id map and the
    catalogue id; each (collection, movieId) is counted once, so a rating
    counts once per collection even through repeated catalogue rows.
    """
    members = members.where(F.col("collection_id").isNotNull()).select("id", "collection_id")
    rated_ids = rated_catalogue_ids(ratings, links)
    movie_counts = (members.join(rated_ids, F.col("id") == F.col("rated_id"), "left")
                    .groupBy("collection_id").agg(F.count(F.lit(1)).alias("movies"),
                                                  F.count("rated_id").alias("rated_movies")))
    reach = reached_from(links, members).join(per_movie_ratings(ratings), "movieId")
    sums = reach.groupBy("collection_id").agg(F.sum("rows").alias("ratings"), F.sum("rated").alias("rated"),
                                              F.sum("rating_sum").alias("rating_sum"))
    out = movie_counts.join(sums, "collection_id", "left")
    return out.select("collection_id", F.col("movies").cast("bigint"), F.col("rated_movies").cast("bigint"),
                      F.coalesce("ratings", F.lit(0)).cast("bigint").alias("ratings"),
                      _mean_from_parts(F.col("rating_sum"), F.col("rated")).alias("average_rating"))


def keyword_rating_summary(keyword_rows: DataFrame, links: DataFrame, ratings: DataFrame) -> DataFrame:
    """Per keyword: catalogue ids using it, those with ratings, ratings and their rounded mean.

    Keywords are listed per catalogue id, which the id map links to ratings;
    each (keyword, movieId) is counted once, and ratings arrive pre-aggregated
    per movieId.
    """
    pairs = (keyword_rows.where(F.col("id").isNotNull() & F.col("keyword_id").isNotNull())
             .select("keyword_id", "id").distinct())
    rated_ids = rated_catalogue_ids(ratings, links)
    movie_counts = (pairs.join(rated_ids, F.col("id") == F.col("rated_id"), "left")
                    .groupBy("keyword_id").agg(F.count(F.lit(1)).alias("movies"),
                                               F.count("rated_id").alias("rated_movies")))
    reach = (pairs.join(links.where(F.col("tmdbId").isNotNull()), F.col("id") == F.col("tmdbId"))
             .select("keyword_id", "movieId").distinct().join(per_movie_ratings(ratings), "movieId"))
    sums = reach.groupBy("keyword_id").agg(F.sum("rows").alias("ratings"), F.sum("rated").alias("rated"),
                                           F.sum("rating_sum").alias("rating_sum"))
    out = movie_counts.join(sums, "keyword_id", "left")
    return out.select("keyword_id", F.col("movies").cast("bigint"), F.col("rated_movies").cast("bigint"),
                      F.coalesce("ratings", F.lit(0)).cast("bigint").alias("ratings"),
                      _mean_from_parts(F.col("rating_sum"), F.col("rated")).alias("average_rating"))


def rating_age_profile(times: DataFrame, links: DataFrame, movies: DataFrame) -> DataFrame:
    """Per release decade of the rated film and calendar year of rating: ratings and mean rating.

    Ratings are first reduced per (movieId, year); each movieId counts once
    per decade its catalogue rows carry, so repeated catalogue rows do not
    count a rating twice.
    """
    per_year = (times.where(F.col("rating_date").isNotNull())
                .groupBy("movieId", F.year("rating_date").alias("rating_year"))
                .agg(F.count(F.lit(1)).alias("rows"), F.count("rating").alias("rated"),
                     F.sum("rating").alias("rating_sum")))
    decades = movies.select("id", (F.floor(F.year("release_date") / 10) * 10).cast("int").alias("decade"))
    joined = per_year.join(reached_from(links, decades), "movieId")
    sums = joined.groupBy("decade", "rating_year").agg(
        F.sum("rows").alias("ratings"), F.sum("rated").alias("rated"), F.sum("rating_sum").alias("rating_sum"))
    return sums.select("decade", F.col("rating_year").cast("int"), F.col("ratings").cast("bigint"),
                       _mean_from_parts(F.col("rating_sum"), F.col("rated"), None).alias("average_rating"))


def top_rated_movies(ratings: DataFrame, k: int = 100, min_ratings: int = 50) -> DataFrame:
    """The k best-rated movies among those with at least ``min_ratings`` ratings."""
    per_movie = (ratings.where(F.col("rating").isNotNull()).groupBy("movieId")
                 .agg(F.count(F.lit(1)).alias("ratings"), F.avg("rating").alias("average_rating"))
                 .where(F.col("ratings") >= min_ratings))
    order = [F.col("average_rating").desc(), F.col("ratings").desc(), F.col("movieId").asc()]
    best = per_movie.orderBy(*order).limit(k)
    ranked = best.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
    return ranked.select("rank", "movieId", F.col("ratings").cast("bigint"), "average_rating")


def company_financials(movies: DataFrame) -> DataFrame:
    """Per production company: films, known budgets and revenues, released films.

    A film's companies stand in the row of its figures, so nothing is joined.
    """
    listed = parse_swapped_list("production_companies", ["id"])
    ids = F.array_distinct(F.transform(listed, lambda e: int_field(e["id"])))
    films = movies.select(F.explode(ids).alias("company_id"), "budget", "revenue", "status_groups")
    return films.where(F.col("company_id").isNotNull()).groupBy("company_id").agg(
        F.count(F.lit(1)).alias("movies"),
        F.count("budget").alias("with_budget"),
        F.sum("budget").alias("total_budget"),
        F.sum("revenue").alias("total_revenue"),
        F.count_if(F.col("status_groups") == "released").alias("released"))


def country_release_counts(movies: DataFrame) -> DataFrame:
    """Films per production country and release year, a film once per country."""
    listed = parse_swapped_list("production_countries", ["iso_3166_1"])
    codes = F.array_distinct(F.transform(listed, lambda e: cut(e["iso_3166_1"], 2)))
    films = movies.select(F.explode(codes).alias("iso_3166_1"), F.year("release_date").alias("release_year"))
    return films.groupBy("iso_3166_1", "release_year").agg(F.count(F.lit(1)).alias("movies"))


def rated_catalogue_ids(ratings: DataFrame, links: DataFrame) -> DataFrame:
    """Distinct non-NULL tmdbIds of links whose movieId has at least one rating."""
    rated = ratings.select("movieId").distinct()
    return (links.join(rated, "movieId", "left_semi").where(F.col("tmdbId").isNotNull())
            .select(F.col("tmdbId").alias("rated_id")).distinct())


def language_catalogue_share(movies: DataFrame, links: DataFrame, ratings: DataFrame) -> DataFrame:
    """Per original language: movies, share of the catalogue, and rated movies."""
    rated_ids = rated_catalogue_ids(ratings, links)
    flagged = movies.select("original_language", "id").join(
        rated_ids, F.col("id") == F.col("rated_id"), "left")
    per_lang = flagged.groupBy("original_language").agg(
        F.count(F.lit(1)).alias("movies"),
        F.count("rated_id").alias("rated_movies"))
    total = movies.agg(F.count(F.lit(1))).first()[0]
    return per_lang.select("original_language", "movies",
                           (F.col("movies") / F.lit(float(total))).alias("share"), "rated_movies")


def monthly_rating_activity(times: DataFrame) -> DataFrame:
    """Per calendar month: ratings, active users and movies, mean rating.

    Users and movies are counted in an aggregation each, both combined on the
    map side; only the few monthly rows are joined.
    """
    dated = times.where(F.col("rating_date").isNotNull()).withColumn(
        "month", F.trunc(F.to_date("rating_date"), "month"))
    movies = (dated.groupBy("month", "movieId")
              .agg(F.count(F.lit(1)).alias("rows"), F.count("rating").alias("rated"), F.sum("rating").alias("rating_sum"))
              .groupBy("month")
              .agg(F.sum("rows").alias("ratings"), F.count("movieId").alias("movies"),
                   F.sum("rated").alias("rated"), F.sum("rating_sum").alias("rating_sum")))
    users = dated.select("month", "userId").distinct().groupBy("month").agg(F.count("userId").alias("users"))
    return movies.join(users, "month").select(
        "month", "ratings", "users", "movies",
        _mean_from_parts(F.col("rating_sum"), F.col("rated"), None).alias("average_rating"))


def rating_activity_by_weekday(times: DataFrame) -> DataFrame:
    """Per weekday (1 = Sunday .. 7 = Saturday) and hour of the rating time: ratings and mean rating."""
    dated = times.where(F.col("rating_date").isNotNull())
    return dated.groupBy(F.dayofweek("rating_date").alias("weekday"), F.hour("rating_date").alias("hour")).agg(
        F.count(F.lit(1)).alias("ratings"), F.avg("rating").alias("average_rating"))


def movie_rating_histogram(ratings: DataFrame) -> DataFrame:
    """Per movie and rating value: how many rows hold it."""
    return (ratings.where(F.col("rating").isNotNull()).groupBy("movieId", "rating")
            .agg(F.count(F.lit(1)).alias("ratings")))


def release_year_summary(movies: DataFrame) -> DataFrame:
    """Per release year: catalogue rows, mean runtime and vote average, total revenue."""
    return movies.groupBy(F.year("release_date").alias("release_year")).agg(
        F.count(F.lit(1)).alias("movies"),
        F.avg("runtime").alias("mean_runtime"),
        F.avg("vote_average").alias("mean_vote_average"),
        F.sum("revenue").alias("total_revenue"))


def movie_return_on_budget(movies: DataFrame) -> DataFrame:
    """Revenue over budget for movies with both known."""
    known = movies.where(F.col("budget").isNotNull() & F.col("revenue").isNotNull())
    return known.select("movie_id", "id", "title", "budget", "revenue",
                        (F.col("revenue") / F.col("budget")).cast("double").alias("return_ratio"))


def keyword_release_trends(keyword_rows: DataFrame, movies: DataFrame) -> DataFrame:
    """Per keyword and release year: distinct catalogue ids using it."""
    pairs = (keyword_rows.select("id", "keyword_id")
             .where(F.col("id").isNotNull() & F.col("keyword_id").isNotNull()).distinct())
    years = movies.where(F.col("id").isNotNull()).select(
        "id", F.year("release_date").alias("release_year"))
    joined = pairs.join(years, "id").select("keyword_id", "release_year", "id").distinct()
    return joined.groupBy("keyword_id", "release_year").agg(F.count(F.lit(1)).alias("movies"))


def top_movies_per_year(times: DataFrame, k: int = 10) -> DataFrame:
    """Per calendar year of rating: the k most-rated movies."""
    per = (times.where(F.col("rating_date").isNotNull())
           .groupBy(F.year("rating_date").alias("year"), "movieId")
           .agg(F.count(F.lit(1)).alias("ratings")))
    ranked = top_k_per_group(per, ["year"], [F.col("ratings").desc(), F.col("movieId").asc()], k,
                             salt_cols=["movieId"])
    return ranked.select(F.col("year").cast("int"), "rank", "movieId", "ratings")


SESSION_BYTES = 4 << 20  # of Parquet files a partition: a task groups its ratings twice and sorts them as well


def user_rating_sessions(times: DataFrame, gap_minutes: int = 30, slice_unit: str = "hour") -> DataFrame:
    """Per user: maximal runs of ratings each at most ``gap_minutes`` after the previous.

    Ratings of one user and second are counted first.  Sessions are then found
    within (user, hour) slices, which hold at most one row per second however
    often a rating repeats; the slice sessions are then chained
    across slice borders by a second window over those pieces, at most one per
    active hour of a user.
    """
    gap = F.expr(f"INTERVAL {int(gap_minutes)} MINUTES")
    sliced = times.where(F.col("rating_date").isNotNull()).withColumn("_slice", F.date_trunc(slice_unit, "rating_date"))
    dated = (in_small_partitions(sliced.select("userId", "_slice", "rating_date"), "userId", "_slice", target_bytes=SESSION_BYTES)
             .groupBy("userId", "_slice", "rating_date").agg(F.count(F.lit(1)).alias("_rows")))
    w = Window.partitionBy("userId", "_slice").orderBy("rating_date")
    prev = F.lag("rating_date").over(w)
    starts = dated.withColumn("_new", F.when(prev.isNull() | (F.col("rating_date") > prev + gap), 1)
                              .otherwise(0))
    local = starts.withColumn("_sid", F.sum("_new").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    pieces = local.groupBy("userId", "_slice", "_sid").agg(
        F.min("rating_date").alias("start"), F.max("rating_date").alias("end"),
        F.sum("_rows").alias("n"))
    w2 = Window.partitionBy("userId").orderBy("start", "end")
    prev_end = F.max("end").over(w2.rowsBetween(Window.unboundedPreceding, -1))
    chained = in_small_partitions(pieces, "userId", target_bytes=SESSION_BYTES).withColumn("_new", F.when(prev_end.isNull() | (F.col("start") > prev_end + gap), 1)
                                .otherwise(0))
    chained = chained.withColumn("_session", F.sum("_new").over(w2.rowsBetween(Window.unboundedPreceding, 0)))
    return chained.groupBy("userId", "_session").agg(
        F.min("start").alias("session_start"), F.max("end").alias("session_end"),
        F.sum("n").cast("bigint").alias("ratings")).drop("_session")


def sample_ratings_by_user(ratings: DataFrame, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """Every rating of a user sample, each user taken with probability ``fraction``.

    The draw is a hash of (seed, userId) mapped to [0, 1), so it is the same
    for a given seed and input, needs no shuffle, and keeps whole users.
    """
    u = F.pmod(F.xxhash64(F.lit(int(seed)), F.col("userId")), F.lit(1 << 53)) / F.lit(float(1 << 53))
    return ratings.where(u < F.lit(float(fraction)))


# ---------------------------------------------------------------- approximate statistics


def approx_distinct_raters(ratings: DataFrame, rsd: float = 0.01, exact_below: int = 20_000) -> DataFrame:
    """Per movie: distinct raters, estimated (HyperLogLog++ with partial aggregation) for much-rated movies.

    A sketch takes as much memory as thousands of ratings, and a task holds one per movie.  So only movies
    with more than ``exact_below`` ratings get one; the raters of the others are counted exactly.
    """
    much = F.broadcast(ratings.groupBy("movieId").agg(F.count(F.lit(1)).alias("rows"))
                       .where(F.col("rows") > exact_below).select("movieId"))
    estimated = (ratings.join(much, "movieId", "left_semi").groupBy("movieId")
                 .agg(F.approx_count_distinct("userId", rsd).alias("raters")))
    exact = (ratings.join(much, "movieId", "left_anti").select("movieId", "userId")
             .repartition(key_partitions(ratings), "movieId", "userId").distinct()
             .groupBy("movieId").agg(F.count(F.lit(1)).alias("raters")))
    return estimated.unionByName(exact)


def approx_heavy_hitter_movies(ratings: DataFrame, share: float = 0.01) -> DataFrame:
    """Movies drawing at least ``share`` of all ratings.

    Per-movie counts come from map-side partial aggregation - one small row
    per movie and task - which is cheaper here than any sketch and exact,
    so the reported counts carry no estimation error.  The total is a
    separate global aggregate (a single number), so no task ever holds every
    movie.
    """
    total = ratings.agg(F.count(F.lit(1))).first()[0]
    per_movie = ratings.groupBy("movieId").agg(F.count(F.lit(1)).alias("ratings"))
    return per_movie.where(F.col("ratings") >= F.lit(float(total) * share)).select("movieId", "ratings")


def approx_rating_median(ratings: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per movie: approximate median of its non-NULL ratings (mergeable quantile sketch)."""
    return (ratings.where(F.col("rating").isNotNull()).groupBy("movieId")
            .agg(F.percentile_approx("rating", 0.5, accuracy).alias("median_rating")))


USER_ACTIVITY_PROBABILITIES = (0.5, 0.9, 0.99, 0.999)


def approx_user_activity_quantiles(ratings: DataFrame, probabilities=USER_ACTIVITY_PROBABILITIES,
                                   accuracy: int = 10000) -> DataFrame:
    """Approximate quantiles of the number of ratings per user."""
    per_user = ratings.groupBy("userId").agg(F.count(F.lit(1)).alias("c"))
    q = per_user.agg(F.percentile_approx("c", list(probabilities), accuracy).alias("q"))
    probs = F.array(*[F.lit(float(p)) for p in probabilities])
    return q.select(F.arrays_zip(probs.alias("p"), F.col("q").alias("v")).alias("z")).select(
        F.inline("z")).select(F.col("p").cast("double"), F.col("v").cast("bigint").alias("ratings_per_user"))


# ---------------------------------------------------------------- jobs over a source folder


def job_ratings_with_movies(spark: SparkSession, location: str) -> DataFrame:
    layers = Layers(spark, location)
    return ratings_with_movies(layers.fact_ratings, layers.links, layers.movies)


def job_genre_rating_summary(spark: SparkSession, location: str) -> DataFrame:
    layers = Layers(spark, location)
    return genre_rating_summary(layers.typed_ratings, layers.links, layers.typed_movies)


def job_user_genre_affinity(spark: SparkSession, location: str) -> DataFrame:
    layers = Layers(spark, location)
    return user_genre_affinity(layers.typed_ratings, layers.links, layers.typed_movies)


def job_collection_rating_summary(spark: SparkSession, location: str) -> DataFrame:
    layers = Layers(spark, location)
    return collection_rating_summary(layers.collection_members, layers.links, layers.typed_ratings)


def job_keyword_rating_summary(spark: SparkSession, location: str) -> DataFrame:
    layers = Layers(spark, location)
    return keyword_rating_summary(layers.keyword_rows, layers.links, layers.typed_ratings)


def job_rating_age_profile(spark: SparkSession, location: str) -> DataFrame:
    layers = Layers(spark, location)
    return rating_age_profile(layers.rating_times, layers.links, layers.typed_movies)


def job_top_rated_movies(spark: SparkSession, location: str) -> DataFrame:
    return top_rated_movies(Layers(spark, location).typed_ratings)


def job_company_financials(spark: SparkSession, location: str) -> DataFrame:
    return company_financials(Layers(spark, location).typed_movies)


def job_country_release_counts(spark: SparkSession, location: str) -> DataFrame:
    return country_release_counts(Layers(spark, location).typed_movies)


def job_language_catalogue_share(spark: SparkSession, location: str) -> DataFrame:
    layers = Layers(spark, location)
    return language_catalogue_share(layers.typed_movies, layers.links, layers.typed_ratings)


def job_monthly_rating_activity(spark: SparkSession, location: str) -> DataFrame:
    return monthly_rating_activity(Layers(spark, location).rating_times)


def job_rating_activity_by_weekday(spark: SparkSession, location: str) -> DataFrame:
    return rating_activity_by_weekday(Layers(spark, location).rating_times)


def job_movie_rating_histogram(spark: SparkSession, location: str) -> DataFrame:
    return movie_rating_histogram(Layers(spark, location).typed_ratings)


def job_release_year_summary(spark: SparkSession, location: str) -> DataFrame:
    return release_year_summary(Layers(spark, location).typed_movies)


def job_movie_return_on_budget(spark: SparkSession, location: str) -> DataFrame:
    return movie_return_on_budget(Layers(spark, location).movies)


def job_keyword_release_trends(spark: SparkSession, location: str) -> DataFrame:
    layers = Layers(spark, location)
    return keyword_release_trends(layers.keyword_rows, layers.typed_movies)


def job_top_movies_per_year(spark: SparkSession, location: str) -> DataFrame:
    return top_movies_per_year(Layers(spark, location).rating_times)


def job_user_rating_sessions(spark: SparkSession, location: str) -> DataFrame:
    return user_rating_sessions(Layers(spark, location).rating_times)


def job_sample_ratings_by_user(spark: SparkSession, location: str) -> DataFrame:
    return sample_ratings_by_user(Layers(spark, location).raw("ratings"))


def job_approx_distinct_raters(spark: SparkSession, location: str) -> DataFrame:
    return approx_distinct_raters(Layers(spark, location).typed_ratings)


def job_approx_heavy_hitter_movies(spark: SparkSession, location: str) -> DataFrame:
    return approx_heavy_hitter_movies(Layers(spark, location).typed_ratings)


def job_approx_rating_median(spark: SparkSession, location: str) -> DataFrame:
    return approx_rating_median(Layers(spark, location).typed_ratings)


def job_approx_user_activity_quantiles(spark: SparkSession, location: str) -> DataFrame:
    return approx_user_activity_quantiles(Layers(spark, location).typed_ratings)

"""Reference SQL for the warehouse objects, written for DuckDB.

Each constant is one self-contained query over the raw source tables
registered as views under their own names (``movie_metadata``, ``ratings``,
``links``, ``credits``, ``keywords``).  The tests run these in DuckDB and
compare the results with the Spark jobs, so every rule is stated twice, in
two independent forms.  Where DuckDB is laxer than the rule (integer casts
of '81.0', JSON with trailing commas or NaN), the SQL adds explicit guards.
"""

from __future__ import annotations

from reelhouse.sources.schemas import MOVIE_METADATA_COLUMNS

_INT = r"'\s*[+-]?[0-9]+\s*'"


def _int_text(x: str, typ: str) -> str:
    return (f"CASE WHEN regexp_full_match({x}, {_INT}) "
            f"THEN TRY_CAST(regexp_replace({x}, '\\s', '', 'g') AS {typ}) END")


def _t(x: str) -> str:
    return f"trim({x}, ' ')"


def _float(x: str) -> str:
    t = _t(x)
    return (f"CASE WHEN regexp_full_match({t}, '[+-]?[0-9.]+([eE][+-]?[0-9]+)?') "
            f"AND isfinite(TRY_CAST({t} AS DOUBLE)) THEN TRY_CAST({t} AS DOUBLE) END")


def _list_shape(x: str) -> str:
    t = _t(x)
    return f"CASE WHEN substr({t}, 1, 1) IN ('[', '{{') AND ends_with({t}, '}}]') THEN {t} END"


def _title(x: str) -> str:
    t = _t(x)
    return f"CASE WHEN lower({t}) NOT IN ('n/a', 'unknown', 'nan') AND length({t}) < 300 THEN {t} END"


_MOVIE_ORDER = ", ".join([_int_text("id", "BIGINT") + " ASC NULLS FIRST"]
                         + [f'"{c}" ASC NULLS FIRST' for c in MOVIE_METADATA_COLUMNS])

SILVER_MOVIES_CTE = f"""
silver_movies AS (
  SELECT
    row_number() OVER (ORDER BY {_MOVIE_ORDER}) AS movie_id,
    CAST(CASE WHEN {_int_text("id", "BIGINT")} BETWEEN 1 AND 20000000 THEN {_int_text("id", "BIGINT")} END AS INTEGER) AS id,
    CASE WHEN lower(substr(imdb_id, 1, 2)) = 'tt' AND length({_t("imdb_id")}) BETWEEN 9 AND 10
              AND regexp_full_match(right({_t("imdb_id")}, 7), '[0-9]{{7}}') THEN {_t("imdb_id")} END AS imdb_id,
    {_title("title")} AS title,
    {_title("original_title")} AS original_title,
    CASE WHEN regexp_full_match({_t("original_language")}, '[A-Za-z]{{2}}') THEN lower({_t("original_language")}) END AS original_language,
    CASE lower({_t("adult")}) WHEN 'true' THEN true WHEN 'false' THEN false END AS adult,
    CASE lower({_t("video")}) WHEN 'true' THEN true WHEN 'false' THEN false END AS video,
    lower({_t("status")}) AS status,
    CASE lower({_t("status")}) WHEN 'released' THEN 'released' WHEN 'canceled' THEN 'inactive'
         WHEN 'planned' THEN 'active' WHEN 'rumored' THEN 'active' WHEN 'in production' THEN 'active'
         WHEN 'post production' THEN 'active' END AS status_groups,
    CASE WHEN regexp_full_match({_t("release_date")}, '[0-9]{{4}}-[0-9]{{1,2}}-[0-9]{{1,2}}([ T][0-9:.]+)?')
              AND substr({_t("release_date")}, 1, 4) <> '0000'
         THEN TRY_CAST(regexp_extract({_t("release_date")}, '^[0-9]+-[0-9]+-[0-9]+') AS DATE) END AS release_date,
    CASE WHEN {_int_text(_t("runtime"), "INTEGER")} BETWEEN 1 AND 600 THEN {_int_text(_t("runtime"), "INTEGER")} END AS runtime,
    CASE WHEN {_int_text(_t("budget"), "BIGINT")} > 1 THEN {_int_text(_t("budget"), "BIGINT")} END AS budget,
    CASE WHEN {_int_text(_t("revenue"), "BIGINT")} > 1 THEN {_int_text(_t("revenue"), "BIGINT")} END AS revenue,
    {_float("popularity")} AS popularity,
    CASE WHEN {_float("vote_average")} BETWEEN 0 AND 10 THEN round({_float("vote_average")}, 1) END AS vote_average,
    CASE WHEN {_int_text(_t("vote_count"), "INTEGER")} >= 0 THEN {_int_text(_t("vote_count"), "INTEGER")} END AS vote_count,
    CASE WHEN regexp_matches({_t("homepage")}, '^(?i)(http|www)') AND contains({_t("homepage")}, '.')
         THEN substr({_t("homepage")}, 1, 255) END AS homepage,
    CASE WHEN regexp_full_match({_t("poster_path")}, '(?is)/.*\\.(jpe?g|png)') THEN substr({_t("poster_path")}, 1, 255) END AS poster_path,
    CASE WHEN length({_t("tagline")}) BETWEEN 3 AND 300 AND regexp_matches({_t("tagline")}, '[A-Za-z]')
              AND lower({_t("tagline")}) <> 'nan' THEN {_t("tagline")} END AS tagline,
    CASE WHEN length({_t("overview")}) BETWEEN 10 AND 4000 THEN {_t("overview")} END AS overview,
    {_list_shape("spoken_languages")} AS spoken_languages,
    {_list_shape("genres")} AS genres,
    {_list_shape("production_companies")} AS production_companies,
    {_list_shape("production_countries")} AS production_countries
  FROM movie_metadata
)"""

SILVER_RATINGS_CTE = f"""
typed_ratings AS (
  SELECT userId, movieId, rating, {_int_text('"timestamp"', "BIGINT")} AS ts FROM ratings
),
silver_ratings AS (
  SELECT row_number() OVER (ORDER BY userId ASC NULLS FIRST, movieId ASC NULLS FIRST,
                                     ts ASC NULLS FIRST, rating ASC NULLS FIRST) AS rating_id,
         userId, movieId, rating, ts AS "timestamp"
  FROM typed_ratings
)"""

FACT_RATINGS_CTE = """
fact_ratings AS (
  SELECT rating_id, userId, movieId, rating,
         CASE WHEN "timestamp" BETWEEN -62135596800 AND 253402300799
              THEN TIMESTAMP '1970-01-01 00:00:00' + to_seconds("timestamp") END AS rating_date
  FROM silver_ratings
)"""

SILVER_LINKS_CTE = """
silver_links AS (SELECT movieId, imdbId, tmdbId FROM links)"""


def _rounded_mean(x: str) -> str:
    """Half-up (away from zero) mean to 2 decimals, exact for sums of half-steps."""
    return (f"CASE WHEN count({x}) > 0 THEN sign(sum({x})) * "
            f"floor((200 * abs(sum({x})) + count({x})) / (2 * count({x}))) / 100 END")


def _with(*ctes: str) -> str:
    return "WITH " + ",".join(ctes)


def _strict_list(x: str) -> str:
    """DuckDB validity of quote-swapped list text, tightened to strict JSON."""
    q = f"replace({x}, '''', '\"')"
    return (f"json_valid({q}) AND NOT regexp_matches({q}, ',\\s*[\\]}}]') "
            f"AND NOT regexp_matches({q}, '[:,\\[]\\s*-?(NaN|Infinity|inf)') "
            f"AND json_type({q}) = 'ARRAY' "
            f"AND list_bool_and(list_transform(from_json({q}, '[\"json\"]'), lambda e: json_type(e) = 'OBJECT'))")


def _elements(x: str) -> str:
    return f"unnest(from_json(replace({x}, '''', '\"'), '[\"json\"]'))"


def _json_int(v: str) -> str:
    return _int_text(v, "INTEGER")


def _extracted_cte(name: str, column: str, select: str, key: str = "movie_id", source: str = "silver_movies") -> str:
    return f"""
{name} AS (
  SELECT {key}, {select}
  FROM (SELECT {key}, {_elements(column)} AS e FROM {source}
        WHERE {column} IS NOT NULL AND {_strict_list(column)})
)"""


COMPANY_EXTRACTED_CTE = _extracted_cte(
    "company_extracted", "production_companies",
    f"{_json_int("e->>'id'")} AS company_id, substr(e->>'name', 1, 200) AS company_name")

GENRE_EXTRACTED_CTE = _extracted_cte(
    "genre_all", "genres",
    f"{_json_int("e->>'id'")} AS genre_id, substr(e->>'name', 1, 200) AS genre_name") + """,
genre_extracted AS (
  SELECT * FROM genre_all
  WHERE lower(rtrim(genre_name, ' ')) IN ('action', 'adventure', 'animation', 'comedy', 'crime',
      'documentary', 'drama', 'family', 'fantasy', 'horror', 'music', 'mystery', 'romance',
      'science fiction', 'thriller')
)"""

COUNTRY_EXTRACTED_CTE = _extracted_cte(
    "country_extracted", "production_countries",
    "substr(e->>'iso_3166_1', 1, 2) AS iso_3166_1, substr(e->>'name', 1, 200) AS name")

LANGUAGE_EXTRACTED_CTE = _extracted_cte(
    "language_extracted", "spoken_languages",
    "substr(e->>'iso_639_1', 1, 2) AS iso_639_1, substr(e->>'name', 1, 200) AS name")

SILVER_KEYWORDS_CTE = f"""
silver_keywords AS (
  SELECT CAST(CASE WHEN id BETWEEN 1 AND 20000000 THEN id END AS INTEGER) AS id,
         {_list_shape("keywords")} AS keywords
  FROM keywords
)"""

KEYWORD_EXTRACTED_CTE = _extracted_cte(
    "keyword_extracted", "keywords",
    f"{_json_int("e->>'id'")} AS keyword_id, e->>'name' AS keyword_name",
    key="id", source="silver_keywords")

# ---------------------------------------------------------------- full queries

SILVER_MOVIES_SQL = _with(SILVER_MOVIES_CTE) + " SELECT * FROM silver_movies"
SILVER_RATINGS_SQL = _with(SILVER_RATINGS_CTE) + " SELECT * FROM silver_ratings"
SILVER_LINKS_SQL = "SELECT movieId, imdbId, tmdbId FROM links"
SILVER_CREDITS_SQL = f"""SELECT {_list_shape('"cast"')} AS "cast", {_list_shape("crew")} AS crew,
  CAST(CASE WHEN {_int_text("id", "BIGINT")} BETWEEN 1 AND 20000000 THEN {_int_text("id", "BIGINT")} END AS INTEGER) AS id
FROM credits"""
SILVER_KEYWORDS_SQL = _with(SILVER_KEYWORDS_CTE) + " SELECT * FROM silver_keywords"

CLEAN_MOVIE_IDENTIFIERS_SQL = _with(SILVER_MOVIES_CTE) + " SELECT movie_id, id, imdb_id FROM silver_movies"
CLEAN_MOVIE_TEXT_SQL = _with(SILVER_MOVIES_CTE) + (
    " SELECT movie_id, title, original_title, original_language, status, status_groups, homepage,"
    " poster_path, tagline, overview FROM silver_movies")
CLEAN_MOVIE_NUMBERS_SQL = _with(SILVER_MOVIES_CTE) + (
    " SELECT movie_id, adult, video, release_date, runtime, budget, revenue, popularity, vote_average,"
    " vote_count FROM silver_movies")
CLEAN_MOVIE_LISTS_SQL = _with(SILVER_MOVIES_CTE) + (
    " SELECT movie_id, spoken_languages, genres, production_companies, production_countries FROM silver_movies")

DIM_MOVIES_SQL = _with(SILVER_MOVIES_CTE) + """
SELECT movie_id, id, imdb_id, title, original_title, original_language, adult, video, status,
       status_groups, CAST(year(release_date) AS INTEGER) AS release_year, homepage, poster_path, tagline, overview
FROM silver_movies"""

FACT_RATINGS_SQL = _with(SILVER_RATINGS_CTE, FACT_RATINGS_CTE) + " SELECT * FROM fact_ratings"

DIM_USER_SQL = _with(SILVER_RATINGS_CTE, FACT_RATINGS_CTE) + f"""
SELECT userId, count(*) AS ratings, {_rounded_mean("rating")} AS average_rating,
       min(rating_date) AS earliest, max(rating_date) AS latest
FROM fact_ratings GROUP BY userId"""

FACT_MOVIE_SQL = _with(SILVER_RATINGS_CTE, FACT_RATINGS_CTE) + f"""
SELECT movieId, count(*) AS total_rating, {_rounded_mean("rating")} AS average_rating,
       min(rating_date) AS earliest_rating, max(rating_date) AS latest_rating
FROM fact_ratings GROUP BY movieId"""

VW_COMPANY_EXTRACTED_SQL = _with(SILVER_MOVIES_CTE, COMPANY_EXTRACTED_CTE) + " SELECT * FROM company_extracted"
DIM_PROD_COMPANY_SQL = _with(SILVER_MOVIES_CTE, COMPANY_EXTRACTED_CTE) + \
    " SELECT DISTINCT company_id, company_name FROM company_extracted"
FACT_PROD_COMPANY_SQL = _with(SILVER_MOVIES_CTE, COMPANY_EXTRACTED_CTE) + \
    " SELECT movie_id, company_id FROM company_extracted"

VW_GENRE_EXTRACTED_SQL = _with(SILVER_MOVIES_CTE, GENRE_EXTRACTED_CTE) + " SELECT * FROM genre_extracted"
DIM_GENRE_SQL = _with(SILVER_MOVIES_CTE, GENRE_EXTRACTED_CTE) + \
    " SELECT DISTINCT genre_id, genre_name FROM genre_extracted"
FACT_GENRE_SQL = _with(SILVER_MOVIES_CTE, GENRE_EXTRACTED_CTE) + " SELECT movie_id, genre_id FROM genre_extracted"

VW_COUNTRY_EXTRACTED_SQL = _with(SILVER_MOVIES_CTE, COUNTRY_EXTRACTED_CTE) + " SELECT * FROM country_extracted"
DIM_COUNTRY_SQL = _with(SILVER_MOVIES_CTE, COUNTRY_EXTRACTED_CTE) + \
    " SELECT DISTINCT iso_3166_1, name FROM country_extracted"
FACT_COUNTRY_SQL = _with(SILVER_MOVIES_CTE, COUNTRY_EXTRACTED_CTE) + \
    " SELECT movie_id, iso_3166_1 FROM country_extracted"

VW_LANGUAGE_EXTRACTED_SQL = _with(SILVER_MOVIES_CTE, LANGUAGE_EXTRACTED_CTE) + " SELECT * FROM language_extracted"
DIM_LANGUAGE_SQL = _with(SILVER_MOVIES_CTE, LANGUAGE_EXTRACTED_CTE) + \
    " SELECT DISTINCT iso_639_1, name FROM language_extracted"
FACT_LANGUAGE_SQL = _with(SILVER_MOVIES_CTE, LANGUAGE_EXTRACTED_CTE) + \
    " SELECT movie_id, iso_639_1 FROM language_extracted"

VW_KEYWORD_EXTRACTED_SQL = _with(SILVER_KEYWORDS_CTE, KEYWORD_EXTRACTED_CTE) + " SELECT * FROM keyword_extracted"
DIM_KEYWORD_SQL = _with(SILVER_KEYWORDS_CTE, KEYWORD_EXTRACTED_CTE) + \
    " SELECT DISTINCT keyword_id, keyword_name FROM keyword_extracted"
FACT_KEYWORD_SQL = _with(SILVER_KEYWORDS_CTE, KEYWORD_EXTRACTED_CTE) + " SELECT id, keyword_id FROM keyword_extracted"

KEY_VIOLATIONS_SQL = _with(SILVER_MOVIES_CTE) + """
SELECT 'movies' AS table_name, CAST(movie_id AS BIGINT) AS key_value, count(*) AS occurrences
FROM silver_movies GROUP BY movie_id HAVING count(*) > 1 OR movie_id IS NULL
UNION ALL
SELECT 'links', movieId, count(*) FROM links GROUP BY movieId HAVING count(*) > 1 OR movieId IS NULL"""

_WIDTHS = [("original_language", 10), ("imdb_id", 50), ("status", 50), ("status_groups", 50),
           ("homepage", 255), ("poster_path", 255), ("title", 400), ("original_title", 400), ("tagline", 400)]

WIDTH_VIOLATIONS_SQL = _with(SILVER_MOVIES_CTE) + " " + " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, {w} AS width, count(*) FILTER (WHERE length({c}) > {w}) AS violations, "
    f"CAST(max(length({c})) AS INTEGER) AS max_length FROM silver_movies" for c, w in _WIDTHS)

RATINGS_WITH_MOVIES_SQL = _with(SILVER_RATINGS_CTE, FACT_RATINGS_CTE, SILVER_MOVIES_CTE) + """
SELECT f.rating_id, f.userId, f.movieId, f.rating, f.rating_date, l.tmdbId, m.movie_id, m.title
FROM fact_ratings f
LEFT JOIN links l ON l.movieId = f.movieId
LEFT JOIN silver_movies m ON m.id = l.tmdbId"""

_RWM_GENRES = _with(SILVER_RATINGS_CTE, FACT_RATINGS_CTE, SILVER_MOVIES_CTE, GENRE_EXTRACTED_CTE) + """,
rwm AS (
  SELECT f.rating_id, f.userId, f.rating, m.movie_id
  FROM fact_ratings f JOIN links l ON l.movieId = f.movieId JOIN silver_movies m ON m.id = l.tmdbId
),
fg AS (SELECT DISTINCT movie_id, genre_id FROM genre_extracted WHERE genre_id IS NOT NULL),
joined AS (SELECT r.*, fg.genre_id FROM rwm r JOIN fg ON fg.movie_id = r.movie_id)"""

GENRE_RATING_SUMMARY_SQL = _RWM_GENRES + f""",
per_rating AS (SELECT DISTINCT genre_id, rating_id, rating FROM joined)
SELECT g.genre_id, m.movies, g.ratings, g.average_rating FROM
  (SELECT genre_id, count(*) AS ratings, {_rounded_mean("rating")} AS average_rating
   FROM per_rating GROUP BY genre_id) g
JOIN (SELECT genre_id, count(DISTINCT movie_id) AS movies FROM joined GROUP BY genre_id) m
  ON m.genre_id = g.genre_id"""

USER_GENRE_AFFINITY_SQL = _RWM_GENRES + """,
per_rating AS (SELECT DISTINCT userId, genre_id, rating_id, rating FROM joined)
SELECT userId, genre_id, count(*) AS ratings, avg(rating) AS average_rating
FROM per_rating GROUP BY userId, genre_id"""

TOP_RATED_MOVIES_SQL = _with(SILVER_RATINGS_CTE) + """
SELECT CAST(row_number() OVER (ORDER BY average_rating DESC, ratings DESC, movieId ASC) AS INTEGER) AS rank,
       movieId, ratings, average_rating
FROM (SELECT movieId, count(*) AS ratings, avg(rating) AS average_rating
      FROM silver_ratings WHERE rating IS NOT NULL GROUP BY movieId HAVING count(*) >= 50)
ORDER BY rank LIMIT 100"""

COMPANY_FINANCIALS_SQL = _with(SILVER_MOVIES_CTE, COMPANY_EXTRACTED_CTE) + """
SELECT p.company_id, count(*) AS movies, count(m.budget) AS with_budget, sum(m.budget) AS total_budget,
       sum(m.revenue) AS total_revenue, count(*) FILTER (WHERE m.status_groups = 'released') AS released
FROM (SELECT DISTINCT movie_id, company_id FROM company_extracted WHERE company_id IS NOT NULL) p
JOIN silver_movies m ON m.movie_id = p.movie_id
GROUP BY p.company_id"""

COUNTRY_RELEASE_COUNTS_SQL = _with(SILVER_MOVIES_CTE, COUNTRY_EXTRACTED_CTE) + """
SELECT c.iso_3166_1, CAST(year(m.release_date) AS INTEGER) AS release_year, count(DISTINCT c.movie_id) AS movies
FROM (SELECT DISTINCT movie_id, iso_3166_1 FROM country_extracted) c
JOIN silver_movies m ON m.movie_id = c.movie_id
GROUP BY 1, 2"""

LANGUAGE_CATALOGUE_SHARE_SQL = _with(SILVER_MOVIES_CTE) + """
SELECT original_language, count(*) AS movies, count(*) / sum(count(*)) OVER () AS share,
       count(*) FILTER (WHERE id IN (SELECT tmdbId FROM links WHERE tmdbId IS NOT NULL
                                     AND movieId IN (SELECT movieId FROM ratings))) AS rated_movies
FROM silver_movies GROUP BY original_language"""

MONTHLY_RATING_ACTIVITY_SQL = _with(SILVER_RATINGS_CTE, FACT_RATINGS_CTE) + """
SELECT CAST(date_trunc('month', rating_date) AS DATE) AS month, count(*) AS ratings,
       count(DISTINCT userId) AS users, count(DISTINCT movieId) AS movies, avg(rating) AS average_rating
FROM fact_ratings WHERE rating_date IS NOT NULL GROUP BY 1"""

MOVIE_RATING_HISTOGRAM_SQL = """
SELECT movieId, rating, count(*) AS ratings FROM ratings WHERE rating IS NOT NULL GROUP BY movieId, rating"""

RELEASE_YEAR_SUMMARY_SQL = _with(SILVER_MOVIES_CTE) + """
SELECT CAST(year(release_date) AS INTEGER) AS release_year, count(*) AS movies, avg(runtime) AS mean_runtime,
       avg(vote_average) AS mean_vote_average, sum(revenue) AS total_revenue
FROM silver_movies GROUP BY 1"""

MOVIE_RETURN_ON_BUDGET_SQL = _with(SILVER_MOVIES_CTE) + """
SELECT movie_id, id, title, budget, revenue, CAST(revenue AS DOUBLE) / budget AS return_ratio
FROM silver_movies WHERE budget IS NOT NULL AND revenue IS NOT NULL"""

KEYWORD_RELEASE_TRENDS_SQL = _with(SILVER_KEYWORDS_CTE, KEYWORD_EXTRACTED_CTE, SILVER_MOVIES_CTE) + """
SELECT k.keyword_id, CAST(year(m.release_date) AS INTEGER) AS release_year, count(DISTINCT k.id) AS movies
FROM (SELECT DISTINCT id, keyword_id FROM keyword_extracted WHERE id IS NOT NULL AND keyword_id IS NOT NULL) k
JOIN silver_movies m ON m.id = k.id
GROUP BY 1, 2"""

TOP_MOVIES_PER_YEAR_SQL = _with(SILVER_RATINGS_CTE, FACT_RATINGS_CTE) + """
SELECT year, rank, movieId, ratings FROM (
  SELECT year, movieId, ratings,
         CAST(row_number() OVER (PARTITION BY year ORDER BY ratings DESC, movieId ASC) AS INTEGER) AS rank
  FROM (SELECT CAST(year(rating_date) AS INTEGER) AS year, movieId, count(*) AS ratings
        FROM fact_ratings WHERE rating_date IS NOT NULL GROUP BY 1, 2))
WHERE rank <= 10"""

USER_RATING_SESSIONS_SQL = _with(SILVER_RATINGS_CTE, FACT_RATINGS_CTE) + """,
marked AS (
  SELECT userId, rating_date,
         CASE WHEN lag(rating_date) OVER w IS NULL
                   OR rating_date > lag(rating_date) OVER w + INTERVAL 30 MINUTE THEN 1 ELSE 0 END AS new
  FROM fact_ratings WHERE rating_date IS NOT NULL
  WINDOW w AS (PARTITION BY userId ORDER BY rating_date)
),
numbered AS (
  SELECT *, sum(new) OVER (PARTITION BY userId ORDER BY rating_date, new DESC
                           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS s
  FROM marked
)
SELECT userId, min(rating_date) AS session_start, max(rating_date) AS session_end, count(*) AS ratings
FROM numbered GROUP BY userId, s"""

RATING_QUARANTINE_SQL = _with(SILVER_RATINGS_CTE) + """
SELECT rating_id, CASE
    WHEN rating IS NULL THEN 'missing_rating'
    WHEN rating < 0.5 OR rating > 5 THEN 'rating_out_of_range'
    WHEN floor(rating * 2) <> rating * 2 THEN 'rating_not_half_step'
    WHEN "timestamp" IS NULL THEN 'missing_time'
    WHEN "timestamp" < 788918400 OR "timestamp" >= 1546300800 THEN 'time_out_of_range' END AS reason
FROM silver_ratings
WHERE rating IS NULL OR rating < 0.5 OR rating > 5 OR floor(rating * 2) <> rating * 2
   OR "timestamp" IS NULL OR "timestamp" < 788918400 OR "timestamp" >= 1546300800"""

ID_MAP_CONSISTENCY_SQL = _with(SILVER_MOVIES_CTE) + f"""
SELECT l.movieId, l.tmdbId, l.imdbId, m.movie_id, m.imdb_id
FROM links l JOIN silver_movies m ON m.id = l.tmdbId
WHERE m.imdb_id IS NULL OR ({_int_text("substr(m.imdb_id, 3)", "BIGINT")}) IS NULL
   OR ({_int_text("substr(m.imdb_id, 3)", "BIGINT")}) <> l.imdbId"""

_DUP_COLS = [c for c in ("id imdb_id title original_title original_language adult video status status_groups "
                         "release_date runtime budget revenue popularity vote_average vote_count homepage "
                         "poster_path tagline overview spoken_languages genres production_companies "
                         "production_countries").split()]

DUPLICATE_CATALOGUE_IDS_SQL = _with(SILVER_MOVIES_CTE) + f"""
SELECT id, sum(n) AS copies, count(*) AS variants, min(first_id) AS first_movie_id FROM (
  SELECT {", ".join(_DUP_COLS)}, count(*) AS n, min(movie_id) AS first_id
  FROM silver_movies WHERE id IS NOT NULL GROUP BY ALL)
GROUP BY id HAVING sum(n) > 1"""

ORPHAN_RATINGS_SQL = _with(SILVER_RATINGS_CTE) + """
SELECT rating_id, userId, movieId FROM silver_ratings
WHERE movieId NOT IN (SELECT movieId FROM links WHERE movieId IS NOT NULL)"""

LINK_COVERAGE_SQL = _with(SILVER_MOVIES_CTE) + """
SELECT l.movieId, l.tmdbId,
  (SELECT count(*) FROM silver_movies m WHERE m.id = l.tmdbId) AS catalogue_rows,
  (SELECT count(*) FROM links l2 WHERE l2.tmdbId = l.tmdbId) AS shared_links,
  (SELECT count(*) FROM ratings r WHERE r.movieId = l.movieId) AS ratings
FROM links l"""

CLEANSING_REJECT_COUNTS_SQL = _with(SILVER_MOVIES_CTE) + """,
raw AS (SELECT row_number() OVER (ORDER BY """ + _MOVIE_ORDER + """) AS movie_id, * FROM movie_metadata)
SELECT column_name, raw_non_null, rejected FROM (
  SELECT """ + ", ".join(
    f"count(r.\"{c}\") AS \"nn_{c}\", count(*) FILTER (WHERE r.\"{c}\" IS NOT NULL AND s.\"{c}\" IS NULL) AS \"rej_{c}\""
    for c in MOVIE_METADATA_COLUMNS if c != "belongs_to_collection") + """
  FROM raw r JOIN silver_movies s ON s.movie_id = r.movie_id
) UNPIVOT ((raw_non_null, rejected) FOR column_name IN (""" + ", ".join(
    f"(\"nn_{c}\", \"rej_{c}\") AS '{c}'" for c in MOVIE_METADATA_COLUMNS if c != "belongs_to_collection") + "))"

LATE_FEED_EVENTS_SQL = """
SELECT DISTINCT event_id, movieId, rated_at, arrived_at,
       CAST(epoch(arrived_at) - epoch(rated_at) AS BIGINT) AS delay_seconds
FROM rating_feed WHERE epoch(arrived_at) - epoch(rated_at) > 86400"""

# ---------------------------------------------------------------- rating change feed

_MERGED_RATINGS_CTE = f"""
typed AS (SELECT userId, movieId, rating, {_int_text('"timestamp"', "BIGINT")} AS ts FROM ratings),
snap AS (
  SELECT userId, movieId, rating,
         CASE WHEN ts BETWEEN -62135596800 AND 253402300799
              THEN TIMESTAMP '1970-01-01 00:00:00' + to_seconds(ts) END AS rated_at
  FROM (SELECT *, row_number() OVER (PARTITION BY userId, movieId
                                     ORDER BY ts DESC NULLS LAST, rating DESC NULLS LAST) AS rn FROM typed)
  WHERE rn = 1
),
feed AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY userId, movieId
                                              ORDER BY rated_at DESC, event_id DESC) AS rn
                 FROM (SELECT DISTINCT * FROM rating_feed))
  WHERE rn = 1
),
merged AS (
  SELECT userId, movieId, rating, rated_at FROM feed WHERE op = 'upsert'
  UNION ALL
  SELECT s.userId, s.movieId, s.rating, s.rated_at FROM snap s
  WHERE NOT EXISTS (SELECT 1 FROM feed f WHERE f.userId = s.userId AND f.movieId = s.movieId)
)"""

INCREMENTAL_RATINGS_UPSERT_SQL = _with(_MERGED_RATINGS_CTE) + " SELECT * FROM merged"
STREAM_RATINGS_TO_SILVER_SQL = INCREMENTAL_RATINGS_UPSERT_SQL

INCREMENTAL_FACT_MOVIE_SQL = _with(_MERGED_RATINGS_CTE) + f"""
SELECT movieId, count(*) AS total_rating, {_rounded_mean("rating")} AS average_rating,
       min(rated_at) AS earliest_rating, max(rated_at) AS latest_rating
FROM merged GROUP BY movieId"""

FEED_DEDUP_SQL = "SELECT DISTINCT event_id, userId, movieId, rating, rated_at, op, arrived_at FROM rating_feed"

DAILY_MOVIE_RATING_COUNTS_SQL = """
SELECT movieId, CAST(rated_at AS DATE) AS day, count(*) FILTER (WHERE op = 'upsert') AS upserts,
       count(*) FILTER (WHERE op = 'delete') AS deletes
FROM (SELECT DISTINCT * FROM rating_feed) GROUP BY 1, 2"""

# ---------------------------------------------------------------- added reports

RATING_ACTIVITY_BY_WEEKDAY_SQL = _with(SILVER_RATINGS_CTE, FACT_RATINGS_CTE) + """
SELECT CAST(dayofweek(rating_date) + 1 AS INTEGER) AS weekday, CAST(hour(rating_date) AS INTEGER) AS hour,
       count(*) AS ratings, avg(rating) AS average_rating
FROM fact_ratings WHERE rating_date IS NOT NULL GROUP BY 1, 2"""

_COMPLETENESS = ("overview", "tagline", "homepage", "poster_path", "runtime", "budget", "revenue",
                 "genres", "production_companies", "production_countries", "spoken_languages")

CATALOGUE_COMPLETENESS_SQL = _with(SILVER_MOVIES_CTE) + """
SELECT CAST(floor(year(release_date) / 10) * 10 AS INTEGER) AS decade, count(*) AS movies, """ + ", ".join(
    f"avg(CASE WHEN {c} IS NOT NULL THEN 1.0 ELSE 0.0 END) AS {c}_filled" for c in _COMPLETENESS) + """
FROM silver_movies GROUP BY 1"""

RATING_AGE_PROFILE_SQL = _with(SILVER_RATINGS_CTE, FACT_RATINGS_CTE, SILVER_MOVIES_CTE) + """,
decades AS (
  SELECT DISTINCT l.movieId, CAST(floor(year(m.release_date) / 10) * 10 AS INTEGER) AS decade
  FROM links l JOIN silver_movies m ON m.id = l.tmdbId
)
SELECT d.decade, CAST(year(f.rating_date) AS INTEGER) AS rating_year, count(*) AS ratings, avg(f.rating) AS average_rating
FROM fact_ratings f JOIN decades d ON d.movieId = f.movieId
WHERE f.rating_date IS NOT NULL
GROUP BY 1, 2"""

RATING_HISTORY_SQL = _with(SILVER_RATINGS_CTE, FACT_RATINGS_CTE) + """,
changes AS (
  SELECT userId, movieId, rating, rating_date AS since, 'upsert' AS op, 0 AS source, NULL::BIGINT AS event_id
  FROM fact_ratings WHERE rating_date IS NOT NULL
  UNION ALL
  SELECT userId, movieId, rating, rated_at, op, 1, event_id FROM (SELECT DISTINCT * FROM rating_feed)
),
counting AS (
  SELECT * FROM changes
  QUALIFY row_number() OVER (PARTITION BY userId, movieId, since
                             ORDER BY source DESC, event_id DESC NULLS LAST, rating DESC NULLS LAST) = 1
),
periods AS (SELECT *, lead(since) OVER (PARTITION BY userId, movieId ORDER BY since) AS valid_to FROM counting)
SELECT userId, movieId, rating, since AS valid_from, valid_to FROM periods WHERE op = 'upsert'"""

USER_COHORT_RETENTION_SQL = _with(SILVER_RATINGS_CTE, FACT_RATINGS_CTE) + """,
dated AS (SELECT userId, date_trunc('month', rating_date)::DATE AS month FROM fact_ratings WHERE rating_date IS NOT NULL),
cohorts AS (SELECT userId, min(month) AS cohort_month FROM dated GROUP BY userId),
sizes AS (SELECT cohort_month, count(*) AS cohort_users FROM cohorts GROUP BY 1)
SELECT cohort_month, CAST(date_diff('month', cohort_month, month) AS INTEGER) AS months_later, any_value(cohort_users) AS cohort_users,
       count(DISTINCT userId) AS active_users, count(DISTINCT userId) / any_value(cohort_users) AS retention
FROM dated JOIN cohorts USING (userId) JOIN sizes USING (cohort_month) GROUP BY cohort_month, month"""

RESOLVE_MOVIE_LINKS_SQL = _with(SILVER_MOVIES_CTE) + """,
matches AS (
  SELECT l.movieId, m.movie_id, m.id IS NOT DISTINCT FROM l.tmdbId AND m.id IS NOT NULL AS tmdb,
         coalesce(regexp_full_match(substr(m.imdb_id, 3), '[0-9]+') AND TRY_CAST(substr(m.imdb_id, 3) AS BIGINT) = l.imdbId, false) AS imdb
  FROM links l JOIN silver_movies m
    ON m.id = l.tmdbId OR (regexp_full_match(substr(m.imdb_id, 3), '[0-9]+') AND TRY_CAST(substr(m.imdb_id, 3) AS BIGINT) = l.imdbId)
),
found AS (
  SELECT movieId, min(movie_id) FILTER (WHERE tmdb AND imdb) AS both_id, min(movie_id) FILTER (WHERE tmdb) AS tmdb_id,
         min(movie_id) FILTER (WHERE imdb) AS imdb_id
  FROM matches GROUP BY movieId
)
SELECT l.movieId,
       CASE WHEN both_id IS NOT NULL THEN 'both' WHEN tmdb_id IS NOT NULL AND f.imdb_id IS NOT NULL THEN 'conflict'
            WHEN tmdb_id IS NOT NULL THEN 'tmdb' WHEN f.imdb_id IS NOT NULL THEN 'imdb' ELSE 'none' END AS matched_by,
       CASE WHEN both_id IS NOT NULL THEN both_id WHEN tmdb_id IS NULL OR f.imdb_id IS NULL THEN coalesce(tmdb_id, f.imdb_id) END AS movie_id
FROM links l LEFT JOIN found f ON f.movieId = l.movieId"""

_GOLD_CTES = _with(SILVER_RATINGS_CTE, FACT_RATINGS_CTE, SILVER_MOVIES_CTE, GENRE_EXTRACTED_CTE, COMPANY_EXTRACTED_CTE,
                   COUNTRY_EXTRACTED_CTE, LANGUAGE_EXTRACTED_CTE)


def _join_check(fact: str, dimension: str, key: str, fact_rows: str, dimension_rows: str) -> str:
    facts, rows = f"(SELECT {key} AS k FROM {fact_rows})", f"(SELECT {key} AS k FROM {dimension_rows})"
    return f"""SELECT '{fact}' AS fact_object, '{dimension}' AS dimension_object, '{key}' AS key_column,
  (SELECT count(*) FROM {facts}) AS fact_rows, (SELECT count(*) FROM {facts} f ANTI JOIN {rows} d ON f.k = d.k) AS unmatched_rows,
  (SELECT count(*) FROM {facts} f JOIN {rows} d ON f.k = d.k) AS joined_rows,
  (SELECT count(*) FROM (SELECT k FROM {rows} WHERE k IS NOT NULL GROUP BY k HAVING count(*) > 1)) AS ambiguous_keys"""


STAR_SCHEMA_JOIN_CHECK_SQL = _GOLD_CTES + " " + " UNION ALL ".join(
    [_join_check("fact_ratings", "dim_user", "userId", "fact_ratings", "(SELECT DISTINCT userId FROM fact_ratings)")]
    + [_join_check(fact, "dim_movies", "movie_id", f"{extracted}_extracted", "silver_movies")
       for fact, extracted in (("fact_genre", "genre"), ("fact_prod_company", "company"), ("fact_country", "country"), ("fact_language", "language"))]
    + [_join_check(f"fact_{name}", f"dim_{name}", key, f"{extracted}_extracted", f"(SELECT DISTINCT {pair} FROM {extracted}_extracted)")
       for name, extracted, key, pair in (("genre", "genre", "genre_id", "genre_id, genre_name"),
                                          ("prod_company", "company", "company_id", "company_id, company_name"),
                                          ("country", "country", "iso_3166_1", "iso_3166_1, name"),
                                          ("language", "language", "iso_639_1", "iso_639_1, name"))])

MOVIE_DASHBOARD_EXTRACT_SQL = _GOLD_CTES + f""",
rated AS (
  SELECT l.tmdbId AS id, count(*) AS ratings, {_rounded_mean("f.rating")} AS average_rating, max(f.rating_date) AS latest_rating
  FROM fact_ratings f JOIN links l ON l.movieId = f.movieId GROUP BY 1
),
named AS (""" + " UNION ALL ".join(
    f"SELECT movie_id, '{kind}' AS kind, list(DISTINCT {name} ORDER BY {name}) AS names FROM {kind}_extracted WHERE {name} IS NOT NULL GROUP BY 1"
    for kind, name in (("genre", "genre_name"), ("company", "company_name"), ("country", "name"), ("language", "name"))) + """)
SELECT m.movie_id, m.id, m.title, m.original_language, CAST(year(m.release_date) AS INTEGER) AS release_year, """ + ", ".join(
    f"coalesce((SELECT names FROM named n WHERE n.movie_id = m.movie_id AND kind = '{kind}'), []) AS {column}"
    for kind, column in (("genre", "genres"), ("company", "companies"), ("country", "countries"), ("language", "languages"))) + """,
       coalesce(r.ratings, 0) AS ratings, r.average_rating, r.latest_rating
FROM silver_movies m LEFT JOIN rated r ON r.id = m.id"""

RATING_TRAINING_FEATURES_SQL = _with(SILVER_RATINGS_CTE, FACT_RATINGS_CTE, SILVER_MOVIES_CTE, GENRE_EXTRACTED_CTE) + """,
listed AS (
  SELECT l.movieId, list(DISTINCT g.genre_id) AS genres
  FROM links l JOIN silver_movies m ON m.id = l.tmdbId JOIN genre_extracted g ON g.movie_id = m.movie_id
  WHERE g.genre_id IS NOT NULL GROUP BY 1
),
usable AS (
  SELECT f.*, coalesce(genres, []) AS genres FROM fact_ratings f LEFT JOIN listed USING (movieId)
  WHERE rating BETWEEN 0.5 AND 5 AND rating_date IS NOT NULL
),
shared AS (
  SELECT a.rating_id, avg(b.rating) AS user_genre_average
  FROM usable a JOIN usable b ON a.userId = b.userId AND b.rating_date < a.rating_date AND list_has_any(a.genres, b.genres) GROUP BY 1
)
SELECT rating_id, userId, movieId, rating, rating_date, count(*) OVER of_user AS user_ratings, avg(rating) OVER of_user AS user_average,
       count(*) OVER of_movie AS movie_ratings, avg(rating) OVER of_movie AS movie_average, user_genre_average
FROM usable LEFT JOIN shared USING (rating_id)
WINDOW of_user AS (PARTITION BY userId ORDER BY rating_date RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 SECOND PRECEDING),
       of_movie AS (PARTITION BY movieId ORDER BY rating_date RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 SECOND PRECEDING)"""

#: All columns of the film master but its key, which depends on earlier loads.
FILM_MASTER_SQL = _with(SILVER_MOVIES_CTE) + """
SELECT id, count(*) OVER (PARTITION BY id) AS copies, movie_id, * EXCLUDE (id, movie_id) FROM silver_movies WHERE id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY id ORDER BY vote_count DESC NULLS LAST, movie_id) = 1"""

"""The film master keeps its keys while the catalogue changes."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from compare import assert_same_rows, duckdb_over
from reelhouse.plans import reference_sql as R
from reelhouse.plans.films import FilmMaster, job_film_master
from reelhouse.plans.silver import silver_movies
from reelhouse.sources.schemas import MOVIE_METADATA_COLUMNS


def _catalogue(spark, rows):
    """Raw rows of (id, title, vote_count); all other cells are NULL."""
    given = spark.createDataFrame(rows, "id string, title string, vote_count string")
    return silver_movies(given.select(*[F.col(c) if c in given.columns else F.lit(None).cast("string").alias(c) for c in MOVIE_METADATA_COLUMNS]))


def test_keys_survive_changes_of_the_catalogue(spark, tmp_path):
    master = FilmMaster(spark, str(tmp_path))
    loads = [
        [("5", "five", "1"), ("5", "FIVE", "9"), ("7", "seven", None), (None, "none", "3"), ("x", "bad id", "3")],
        [("7", "seven", None), ("2", "two", "0"), ("2", "two", "0"), ("2", "deux", None)],
        [],
        [("2", "two", "0"), ("5", "five", "1"), ("9", "nine", "1"), ("7", "seven", "4")],
    ]
    wanted = [{5: ("FIVE", 2), 7: ("seven", 1)}, {7: ("seven", 1), 2: ("two", 3)}, {}, {2: ("two", 1), 5: ("five", 1), 7: ("seven", 1), 9: ("nine", 1)}]
    given = {}
    for rows, films in zip(loads, wanted):
        found = master.load(_catalogue(spark, rows)).collect()
        assert {r.id: (r.title, r.copies) for r in found} == films and len(found) == len(films)
        for r in found:
            assert given.setdefault(r.id, r.film_key) == r.film_key
    assert len(set(given.values())) == len(given) == 4
    assert {r.id: r.film_key for r in master.keys().collect()} == given
    assert master.load(_catalogue(spark, loads[-1])).collect() and {r.id: r.film_key for r in master.films().collect()} == given


def test_master_rows_equal_their_sql(spark, data_dir, tmp_path):
    for folder in ("sf0.01", "odd"):
        location = os.path.join(data_dir, folder)
        films = job_film_master(spark, location, str(tmp_path)).drop("film_key")
        assert_same_rows(films.collect(), duckdb_over(location).sql(R.FILM_MASTER_SQL).fetchall(), folder)

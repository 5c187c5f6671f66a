"""The stored warehouse: reruns, rejected loads, and gold following silver."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from reelhouse.operators.checks import CheckFailed
from reelhouse.plans.warehouse import GOLD_OBJECTS, Warehouse, table_sources_in
from reelhouse.sources.csv import read_delimited
from reelhouse.sources.schemas import BRONZE_DDL, MOVIE_METADATA_COLUMNS
from reelhouse.sources.sinks import LayerStore, PublishConflict


def _folder() -> str:
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def _csv(folder: str, name: str, text: str) -> str:
    path = os.path.join(folder, f"{name}.csv")
    with open(path, "w", encoding="utf-8") as f:
        f.write(text)
    return path


def _catalogue(spark, rows):
    return spark.createDataFrame([tuple(r.get(c) for c in MOVIE_METADATA_COLUMNS) for r in rows],
                                 ", ".join(f"{c} string" for c in MOVIE_METADATA_COLUMNS))


def _small_sources(spark, folder, links_text="movieId,imdbId,tmdbId\n1,100,10\n2,200,\n"):
    csv = {
        "ratings": _csv(folder, "ratings", "userId,movieId,rating,timestamp\n1,1,4.0,100\n1,2,, 1.5e9\n2,1,3.5,n/a\n1,1,4.0,100\n"),
        "links": _csv(folder, "links", links_text),
    }
    movies = _catalogue(spark, [
        {"id": "10", "title": "One", "genres": "[{'id': 18, 'name': 'Drama'}]", "status": "Released"},
        {"id": "10", "title": "One", "genres": "[{'id': 18, 'name': 'Drama'}]", "status": "Released"},
        {"id": "x", "title": None, "production_countries": "[{'iso_3166_1': 'USA', 'name': 'US'}]"},
    ])
    tables = {"movie_metadata": movies,
              "credits": spark.createDataFrame([("[]", None, "10")], "cast string, crew string, id string"),
              "keywords": spark.createDataFrame([(10, "[{'id': 1, 'name': 'k'}]")], "id bigint, keywords string")}
    return csv, tables


def test_csv_read_is_strict_and_typed(spark):
    folder = _folder()
    ok = _csv(folder, "ok", "userId,movieId,rating,timestamp\n1,2,3.5, 12 \n3,4,,\n")
    rows = read_delimited(spark, ok, BRONZE_DDL["ratings"]).collect()
    assert [tuple(r) for r in rows] == [(1, 2, 3.5, " 12 "), (3, 4, None, None)]
    for bad in ["userId,movieId,rating,timestamp\n1,2,3.5\n", "userId,movieId,rating,timestamp\n1,x,3.5,1\n"]:
        with pytest.raises(Exception):
            read_delimited(spark, _csv(folder, "bad", bad), BRONZE_DDL["ratings"]).collect()


def test_rejected_loads_keep_the_previous_tables(spark):
    folder = _folder()
    csv, tables = _small_sources(spark, folder)
    wh = Warehouse(spark, os.path.join(folder, "wh"))
    wh.load_bronze(csv, tables)
    wh.load_silver()
    before = sorted(tuple(r) for r in wh.silver.read("links").collect())
    bronze_before = wh.bronze.current_version()

    bad_csv = dict(csv, ratings=_csv(folder, "bad_ratings", "userId,movieId,rating,timestamp\n1,oops,1,1\n"))
    with pytest.raises(Exception):
        wh.load_bronze(bad_csv, tables)
    assert wh.bronze.current_version() == bronze_before

    dup = dict(csv, links=_csv(folder, "dup_links", "movieId,imdbId,tmdbId\n1,100,10\n1,200,20\n"))
    wh.load_bronze(dup, tables)
    with pytest.raises(CheckFailed, match="links key check"):
        wh.load_silver()
    assert sorted(tuple(r) for r in wh.silver.read("links").collect()) == before

    wide = dict(tables, movie_metadata=_catalogue(spark, [{"id": "1", "status": "s" * 51}]))
    wh.load_bronze(csv, wide)
    with pytest.raises(CheckFailed, match="width"):
        wh.load_silver()
    assert sorted(tuple(r) for r in wh.silver.read("links").collect()) == before


def test_gold_views_follow_silver_reloads(spark):
    folder = _folder()
    csv, tables = _small_sources(spark, folder)
    wh = Warehouse(spark, os.path.join(folder, "wh"), name="follow")
    wh.refresh(csv, tables)
    assert spark.table("follow_fact_movie").count() == 2
    more = dict(csv, ratings=_csv(folder, "more", "userId,movieId,rating,timestamp\n1,1,4.0,100\n9,9,1.0,5\n"))
    wh.load_bronze(more, tables)
    wh.load_silver()
    assert sorted(r.movieId for r in spark.table("follow_fact_movie").collect()) == [1, 9]


def test_trial_run_writes_only_its_own_folder(spark, sf001):
    folder = _folder()
    trial = Warehouse(spark, os.path.join(folder, "trial"), name="trial")
    report = trial.refresh(table_sources=table_sources_in(sf001))
    assert report.count() == 28
    assert sorted(os.listdir(folder)) == ["trial"]
    assert spark.table("trial_dim_movies").count() == spark.read.parquet(f"{sf001}/movie_metadata.parquet").count()
    assert report.where(F.col("row_count") < 0).count() == 0


def test_create_tables_publishes_empty_declared_tables(spark):
    wh = Warehouse(spark, os.path.join(_folder(), "wh"))
    wh.create_tables("silver")
    movies = wh.silver.read("movies")
    assert movies.count() == 0 and movies.columns[:3] == ["movie_id", "id", "imdb_id"]
    wh.create_tables("bronze")
    assert wh.bronze.read("ratings").dtypes == [("userId", "bigint"), ("movieId", "bigint"),
                                                ("rating", "double"), ("timestamp", "string")]


def test_bronze_loads_are_complete_or_fail(spark):
    folder = _folder()
    csv, tables = _small_sources(spark, folder)
    wh = Warehouse(spark, os.path.join(folder, "wh"))
    wh.load_bronze(csv, tables)
    with pytest.raises(ValueError, match="keyword"):
        wh.load_bronze(csv, {"keyword": tables["keywords"]})
    with pytest.raises(ValueError, match="credits"):
        wh.refresh(csv, {k: v for k, v in tables.items() if k != "credits"})
    wh.load_bronze({"links": csv["links"]})
    assert wh.bronze.read("ratings").count() == 4 and wh.bronze.read("links").count() == 2


def test_load_log_records_rows_and_seconds(spark):
    folder = _folder()
    csv, tables = _small_sources(spark, folder)
    wh = Warehouse(spark, os.path.join(folder, "wh"))
    wh.refresh(csv, tables)
    logged = {(r.layer, r.object_name): (r.row_count, r.seconds) for r in wh.load_log().collect()}
    assert logged[("bronze", "ratings")][0] == 4 and logged[("silver", "movies")][0] == 3
    assert len(logged) == 2 + 3 + 5 + len(GOLD_OBJECTS)
    assert all(sec >= 0 for _, sec in logged.values())


def test_order_of_versions_does_not_follow_the_clock(spark, monkeypatch):
    store = LayerStore(spark, _folder(), "numbers")
    for n in range(12):
        monkeypatch.setattr("time.time_ns", lambda: 10**18 - n)
        monkeypatch.setattr("time.time", lambda: 10**9 - n)
        version = store.begin()
        store.write(version, "data", spark.range(n))
        store.publish(version)
        assert LayerStore(spark, store.root, "numbers").read("data").count() == n


def test_of_two_loads_at_once_the_second_fails(spark):
    store = LayerStore(spark, _folder(), "numbers")
    first, second = store.begin(), store.begin()
    for version, rows in ((first, 1), (second, 2)):
        store.write(version, "data", spark.range(rows))
    store.publish(second)
    with pytest.raises(PublishConflict):
        store.publish(first)
    assert store.read("data").count() == 2 and store.versions() == [second]


def test_a_load_that_stopped_while_publishing_is_passed_over(spark):
    store = LayerStore(spark, _folder(), "numbers")
    for rows in (1, 2):
        version = store.begin()
        store.write(version, "data", spark.range(rows))
        store.publish(version)
        open(os.path.join(store.base, "_published", f"{2 * rows:012d}"), "w").close()
    assert store.read("data").count() == 2 and list(store.numbered()) == [1, 3]


def test_bronze_lands_tables_of_two_databases(spark):
    folder = _folder()
    csv, tables = _small_sources(spark, folder)
    wh = Warehouse(spark, os.path.join(folder, "wh"))
    wh.load_bronze(csv, tables)
    for database in ("films_test", "people_test"):
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {database} LOCATION '{folder}/{database}'")
    films = spark.createDataFrame([("[]", 7), ("[]", 7)], "keywords string, id bigint")  # columns in another order
    films.write.mode("overwrite").saveAsTable("films_test.keywords")
    spark.range(1).write.mode("overwrite").saveAsTable("people_test.credits")

    report = wh.load_bronze(table_sources={"keywords": "films_test.keywords"}).collect()
    assert [tuple(r) for r in report] == [("keywords", 2)]
    assert [tuple(r) for r in wh.bronze.read("keywords").collect()] == [(7, "[]")] * 2 and wh.bronze.read("credits").count() == 1
    before = wh.bronze.versions()
    for sources, error, named in (({"credits": "people_test.credits"}, ValueError, "cast"), ({"credits": "people_test.none"}, LookupError, "people_test.none"),
                                  ({"films": "films_test.keywords"}, ValueError, "films")):
        with pytest.raises(error, match=named):
            wh.load_bronze(table_sources={"keywords": "films_test.keywords"} | sources)
    assert wh.bronze.versions() == before

"""Opt-in export repair: scalar normalisation, placeholder scrubbing, bronze copies."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import functions as F

from reelhouse.plans import gold, prepare
from reelhouse.plans.layers import Layers
from reelhouse.plans.warehouse import Warehouse
from reelhouse.sources.csv import read_quoted, write_quoted
from reelhouse.sources.schemas import BRONZE_DDL, MOVIE_METADATA_COLUMNS

DDL = ", ".join(f"{c} string" for c in MOVIE_METADATA_COLUMNS)


def _frame(spark, rows):
    return spark.createDataFrame([tuple(r.get(c) for c in MOVIE_METADATA_COLUMNS) for r in rows], DDL)


def test_repair_scalars_cases(spark):
    cases = [
        {"runtime": "81.0", "vote_count": " 12.00 ", "budget": "1.5", "revenue": "0.0", "release_date": "12/25/1999"},
        {"runtime": "81", "vote_count": "x.0", "budget": None, "revenue": " 3000000 ", "release_date": "1999-3-7"},
        {"runtime": ".0", "release_date": "2/30/1999"},
        {"runtime": "81.01", "release_date": " 1999-03-07 "},
        {"release_date": "1999"},
        {"release_date": "1999-12-25T10:00"},
    ]
    got = [r.asDict() for r in prepare.repair_scalars(_frame(spark, cases)).collect()]
    picks = [(g["runtime"], g["vote_count"], g["budget"], g["revenue"], g["release_date"]) for g in got]
    assert picks == [
        ("81", "12", "1.5", "0", "1999-12-25"),
        ("81", "x.0", None, " 3000000 ", "1999-03-07"),
        (".0", None, None, None, "2/30/1999"),
        ("81.01", None, None, None, "1999-03-07"),
        (None, None, None, None, "1999"),
        (None, None, None, None, "1999-12-25T10:00"),
    ]
    again = [r.asDict() for r in prepare.repair_scalars(prepare.repair_scalars(_frame(spark, cases))).collect()]
    assert again == got


def test_scrub_missing_laws(spark):
    rows = [
        {"id": "1", "title": "A", "overview": " NaN ", "tagline": "none", "homepage": "  ", "status": "Null"},
        {"id": " nan", "title": "B"},
        {"id": "3", "title": ""},
        {"id": "4", "title": " kept ", "overview": "nan but more"},
        {"id": "4", "title": " kept ", "overview": "nan but more"},
    ]
    out = prepare.scrub_missing(_frame(spark, rows))
    got = sorted((r.id, r.title, r.overview, r.tagline, r.homepage, r.status) for r in out.collect())
    assert got == [("1", "A", None, None, None, None),
                   ("4", " kept ", "nan but more", None, None, None),
                   ("4", " kept ", "nan but more", None, None, None)]
    placeholder = F.lower(F.trim(F.col("title"))).isin("", "nan", "null", "none")
    assert out.where(placeholder).count() == 0
    assert sorted(tuple(r) for r in prepare.scrub_missing(out).collect()) == sorted(tuple(r) for r in out.collect())


def test_dim_person_is_the_distinct_pairs_of_cast_and_crew(spark, sf001):
    layers = Layers(spark, sf001)
    pairs = {(r.person_id, r.name) for r in layers.cast.collect()} | {(r.person_id, r.name) for r in layers.crew.collect()}
    got = [tuple(r) for r in gold.dim_person(layers.cast, layers.crew).collect()]
    assert len(got) == len(set(got)) and set(got) == pairs


def test_transcode_keeps_every_character(spark):
    import os
    import tempfile

    from reelhouse.sources.csv import transcode, write_quoted
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    # made-up catalogue cells with line breaks, quotes, commas and empty versus NULL text
    rows = [("a,b", 'say "hi"\nline two', None), ("", "L'Atelier 雨\r\nnext", "x"), (None, "  padded  ", "")]
    df = spark.createDataFrame(rows, "c1 string, c2 string, c3 string")
    write_quoted(df, os.path.join(folder, "src"), "UTF-8")
    back = transcode(spark, os.path.join(folder, "src"), os.path.join(folder, "utf16"),
                     "c1 string, c2 string, c3 string")
    assert sorted(map(tuple, back.collect()), key=str) == sorted(rows, key=str)
    raw = open([os.path.join(folder, "utf16", f) for f in os.listdir(os.path.join(folder, "utf16"))
                if f.endswith(".csv")][0], "rb").read()
    assert raw[:2] in (b"\xfe\xff", b"\xff\xfe") or raw[1:2] == b"\x00" or raw[:1] == b"\x00"


def test_exports_are_cleaned_once_and_rejects_stay_as_they_were(spark, data_dir, tmp_path):
    raw, files = {}, {}
    for name in prepare.EXPORTS:
        raw[name] = spark.read.schema(BRONZE_DDL[name]).parquet(f"{data_dir}/odd/{name}.parquet")
        files[name] = str(tmp_path / name)
    odd_ids = spark.createDataFrame([("[]", "[]", None), ("[]", " NaN", "none"), ("", "[{'id': 1}]", "12\n"), (None, None, "7")], BRONZE_DDL["credits"])
    raw["credits"] = raw["credits"].unionByName(odd_ids)
    for name, frame in raw.items():
        write_quoted(frame, files[name], "UTF-8")
    first, second = str(tmp_path / "first"), str(tmp_path / "second")
    report = prepare.prepare_source_files(spark, files, first).collect()
    wanted = {"movie_metadata": prepare.empty_placeholders(prepare.repair_scalars(prepare.repair_json_lists(raw["movie_metadata"]))),
              "credits": prepare.empty_placeholders(raw["credits"]),
              "keywords": prepare.empty_placeholders(prepare.repair_json_lists(raw["keywords"], ("keywords",)), columns=("keywords",))}
    for name, frame in raw.items():
        before, after = [tuple(r) for r in frame.collect()], [tuple(r) for r in wanted[name].collect()]
        needed = [frame.columns.index(c) for c in prepare.EXPORTS[name][0]]
        kept = [n for n, row in enumerate(after) if all(row[i] is not None for i in needed)]
        assert Counter(tuple(r) for r in prepare.read_export(spark, first, name).collect()) == Counter(after[n] for n in kept)
        rejected = read_quoted(spark, f"{first}/rejected/{name}", BRONZE_DDL[name], "UTF-16").collect()
        assert Counter(map(tuple, rejected)) == Counter(before) - Counter(before[n] for n in kept)
        for i, column in enumerate(frame.columns):
            changed = [after[n][i] for n in kept if before[n][i] != after[n][i]]
            row = next(r for r in report if (r.table_name, r.column_name) == (name, column))
            emptied = sum(v is None for v in changed)
            assert row[2:] == (len(kept), len(before) - len(kept), len(changed) - emptied, emptied), (name, column)
    clean = {}
    for name in raw:
        write_quoted(prepare.read_export(spark, first, name), str(tmp_path / f"{name}-again"), "UTF-8")
        clean[name] = str(tmp_path / f"{name}-again")
    assert all(tuple(r[3:]) == (0, 0, 0) for r in prepare.prepare_source_files(spark, clean, second, "UTF-8").collect())
    warehouse = Warehouse(spark, str(tmp_path / "warehouse"))
    landed = warehouse.load_bronze(table_sources={name: prepare.read_export(spark, first, name) for name in raw}).collect()
    assert {r.table_name: r.row_count for r in landed} == {r.table_name: r.written_rows for r in report}

"""List text: strict extraction, quarantine, Python-literal reading and repair."""

from __future__ import annotations

import ast
import json
import random

from reelhouse.functions.pyliteral import list_literal_as_json, literal_as_json
from reelhouse.plans import gold, prepare

# (silver production_companies text, passes the strict test, extracted (id, name) rows)
COMPANY_CASES = [
    ("[{'id': 1, 'name': 'A'}, {'name': 'B', 'id': 2}]", True, [(1, "A"), (2, "B")]),
    ("[{'id': 1, 'name': 'A'}, {'id': 1, 'name': 'A'}]", True, [(1, "A"), (1, "A")]),
    ("[{'name': 'A'}]", True, [(None, "A")]),
    ("[{'ID': 1, 'name': 'A'}]", True, [(None, "A")]),
    ("[{'id': '12', 'name': 'A'}]", True, [(12, "A")]),
    ("[{'id': 'abc', 'name': 'A'}]", True, [(None, "A")]),
    ("[1, {'id': 2}]", False, []),
    ("[null, {'id': 1, 'name': 'A'}]", False, []),
    ("[{'id': 1, 'id': 2}]", False, []),
    ("[{'id': 1, 'name': \"L'Atelier\"}, {'id': 2, 'name': 'None Such'}]", False, []),
    ("[{'id': 1, 'name': None}]", False, []),
    ("[{'id': 1, 'name': 'a\\xa0b'}]", False, []),
    ("[{'id': 1,}]", False, []),
    ("[{'id': 1}] x [{'id': 2}]", False, []),
    ("[{'id': 1}], {'id': 2}]", False, []),
    ("{'id': 1}]", False, []),
    ("[{'id': 1, 'name': {'a': 1}}]", True, [(1, '{"a":1}')]),
    ("[{'id': 99999999999, 'name': 'big'}]", True, [(None, "big")]),
]


def test_company_extraction_cases(spark):
    movies = spark.createDataFrame([(i + 1, c[0]) for i, c in enumerate(COMPANY_CASES)],
                                   "movie_id bigint, production_companies string")
    got = {}
    for r in gold.company_extracted(movies).collect():
        got.setdefault(r.movie_id, []).append((r.company_id, r.company_name))
    for i, (text, _, want) in enumerate(COMPANY_CASES):
        assert sorted(got.get(i + 1, []), key=str) == sorted(want, key=str), text


def test_genre_filter_keeps_curated_names_as_written(spark):
    text = "[{'id': 18, 'name': 'Drama'}, {'id': 10752, 'name': 'War'}, {'id': 35, 'name': 'comedy '}, {'id': 1}]"
    movies = spark.createDataFrame([(1, text)], "movie_id bigint, genres string")
    got = sorted((r.genre_id, r.genre_name) for r in gold.genre_extracted(movies).collect())
    assert got == [(18, "Drama"), (35, "comedy ")]


def test_country_codes_are_cut_to_two(spark):
    text = "[{'iso_3166_1': 'USA', 'name': 'United States of America'}]"
    movies = spark.createDataFrame([(1, text)], "movie_id bigint, production_countries string")
    assert [tuple(r) for r in gold.country_extracted(movies).collect()] == [(1, "US", "United States of America")]


# Python-literal lists as found in credits exports (names made up for the test).
CAST_TEXT = ("[{'cast_id': 2, 'character': 'Talo', 'gender': 1, 'id': 11696, 'name': \"Dan O'Zell\", "
             "'order': 0, 'profile_path': None}, {'character': 'X\\xe9', 'gender': 0, 'id': 7, "
             "'name': 'Kadra \\u010capard', 'order': 1, 'profile_path': '/p.jpg'}]")


def test_cast_lists_read_as_python_literals(spark):
    credits = spark.createDataFrame([(CAST_TEXT, None, 5), ("[{'id': 1, 'name': 'cut", None, 6),
                                     (None, None, 7)], "cast string, crew string, id int")
    got = sorted(tuple(r) for r in gold.cast_extracted(credits).collect())
    assert got == [(5, 7, "Kadra Čapard", "Xé", 1, 0), (5, 11696, "Dan O'Zell", "Talo", 0, 1)]


def _by_python(text: str, floats: bool = True) -> str | None:
    """The same reading with Python's own literal reader."""
    scalars = (str, int, bool, type(None)) + ((float,) if floats else ())
    try:
        value = ast.literal_eval(text.strip(" "))
        dicts = value if isinstance(value, list) else [value]
        if not all(isinstance(d, dict) and all(isinstance(k, str) for k in d)
                   and all(isinstance(v, scalars) for v in d.values()) for d in dicts):
            return None
        out = json.dumps(value, ensure_ascii=False)
        out.encode()
        return out.replace("'", "\\u0027")
    except (ValueError, SyntaxError):
        return None


LITERALS = [
    "[]", "{}", " [{}] ", "[{'id': 1,}, ]", "[{'a': +5, 'b': -0.5, 'c': 1.25}]",
    "[{'id': 1, 'name': \"L'Atelier\"}, {'id': 2, 'name': 'None Such'}]",
    "[{'id': 1, 'name': None, 'ok': True, 'x': 1.5}]",
    "{'id': 10, 'name': 'Saga', 'poster_path': '/a.jpg', 'backdrop_path': None}",
    r"[{'a': 'a\xa0b \u010c \U0001F600 \101 \\x41 \' \" \n\t'}]", "[{'a': 'tab\there, é雨😀: None'}]",
    r"[{'a': '\ud83d'}]", r"[{'a': '\x4'}]", "[{'a': 'line\nend'}]",
    "[1]", "[None]", "[{'a': [1]}]", "[{1: 'a'}]", "[{'a': 'cut", "[{'a' 1}]", "[{'a': 1}] x", "[{,}]", "[,]", "[{'a': 007}]", "x", "",
]


def test_literals_read_as_python_reads_them(spark):
    pick = random.Random(5)
    signs = "ab '\"\\,:{}[]\n\té雨😀None1"
    value = lambda: pick.choice([None, True, False, pick.randint(-99, 10 ** 12), "".join(pick.choices(signs, k=pick.randint(0, 9)))])
    made = [repr([{str(value()): value() for _ in range(pick.randint(0, 4))} for _ in range(pick.randint(0, 4))]) for _ in range(300)]
    cut_off = [t[:pick.randint(0, len(t))] for t in made]
    texts = spark.createDataFrame([(t,) for t in LITERALS + made + cut_off], "t string")
    for r in texts.select("t", literal_as_json("t").alias("any"), list_literal_as_json("t").alias("lists")).collect():
        assert r["any"] == _by_python(r.t), r.t
        assert r["lists"] == (_by_python(r.t, floats=False) if r.t.strip(" ").startswith("[") else None), r.t


def test_long_lists_and_strings_are_read_whole(spark):
    many = str([{"id": i, "name": "it's"} for i in range(30_000)])
    escapes = "[{'a': '" + r"\x41" * 100_000 + "'}]"
    got = spark.createDataFrame([(many,), (escapes,)], "t string").select("t", literal_as_json("t").alias("j")).collect()
    assert all(r.j == _by_python(r.t) for r in got)


def test_repair_json_lists_keeps_other_cells(spark):
    cols = prepare.MOVIE_METADATA_COLUMNS
    row = {c: None for c in cols}
    row.update(genres="[{'id': 1, 'name': \"L'Atelier\"}]", production_companies="[{'id': 1, 'name': 'cut",
               title=" keep 'me' ", spoken_languages="")
    df = spark.createDataFrame([tuple(row[c] for c in cols)], ", ".join(f"{c} string" for c in cols))
    out = prepare.repair_json_lists(df).first().asDict()
    assert out["genres"] == '[{"id": 1, "name": "L\\u0027Atelier"}]'
    assert out["production_companies"] == "[{'id': 1, 'name': 'cut"
    assert out["title"] == " keep 'me' " and out["spoken_languages"] == ""
    again = prepare.repair_json_lists(prepare.repair_json_lists(df)).first().asDict()
    assert again == out
    movies = spark.createDataFrame([(1, out["genres"])], "movie_id bigint, production_companies string")
    assert [tuple(r) for r in gold.company_extracted(movies).collect()] == [(1, 1, "L'Atelier")]


def test_credit_lists_reject_floats(spark):
    credits = spark.createDataFrame([("[{'id': 1, 'name': 'a', 'order': 0.5}]", None, 1)],
                                    "cast string, crew string, id int")
    assert gold.cast_extracted(credits).count() == 0

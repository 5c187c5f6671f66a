"""Cell cleansing rules on hand-made cases, NULL inputs and odd text included."""

from __future__ import annotations

import datetime as dt

import pytest

from reelhouse.functions import cleanse as C

CASES = {
    "clean_id": [("1", 1), (" 42 ", 42), ("20000000", 20000000), ("20000001", None), ("0", None),
                 ("-3", None), ("2001-02-03", None), ("2147483648", None), ("", None), (None, None)],
    "clean_imdb_id": [("tt0000042", "tt0000042"), ("tt12345678 ", "tt12345678"), (" tt0000042", None),
                      ("TT0000042", "TT0000042"), ("ttX1234567", "ttX1234567"), ("tt123456", None),
                      ("tt123456789", None), ("tt1234.56", None), (None, None)],
    "clean_title": [(" Red Ring ", "Red Ring"), ("N/A", None), ("UNKNOWN", None), ("nan", None), ("", ""),
                    ("雨", "雨"), ("a" * 299, "a" * 299), ("a" * 300, None), (None, None)],
    "clean_language": [(" EN ", "en"), ("eng", None), ("e1", None), ("", None), ("en\n", None),
                       ("éa", None), (None, None)],
    "clean_flag": [("True", True), (" FALSE ", False), ("1", None), ("yes", None), ("", None), (None, None)],
    "clean_status": [(" Post Production ", "post production"), ("Shelved", "shelved"), ("", ""), (None, None)],
    "status_group": [("Released", "released"), ("In Production", "active"), (" post production", "active"),
                     ("Planned", "active"), ("Rumored", "active"), ("Canceled", "inactive"),
                     ("Cancelled", None), (None, None)],
    "clean_date": [("1995-10-30", dt.date(1995, 10, 30)), ("1995-1-3", dt.date(1995, 1, 3)),
                   ("1995-10-30 12:00:00", dt.date(1995, 10, 30)), ("1995-02-30", None),
                   ("1995-10-30 junk", None), ("0000-01-01", None), ("22", None), ("10/30/1995", None),
                   ("", None), (None, None)],
    "clean_runtime": [("1", 1), ("600", 600), ("0", None), ("601", None), ("81.0", None), ("\t81", None), ("81\n", None), (None, None)],
    "clean_money": [("0", None), ("1", None), ("2", 2), ("3000000000", 3000000000), ("1e3", None),
                    ("/a.jpg", None), (None, None)],
    "clean_float": [("21.5", 21.5), ("-1", -1.0), ("1e-06", 1e-06), ("NaN", None), ("inf", None),
                    ("1f", None), ("1e999", None), ("1.2.3", None), ("", None), (None, None)],
    "clean_vote_average": [("0", 0.0), ("10", 10.0), ("7.25", 7.3), ("9.96", 10.0), ("10.04", None),
                           ("-0.1", None), ("", None), (None, None)],
    "clean_vote_count": [("0", 0), ("77", 77), ("-1", None), ("7.0", None), ("", None), (None, None)],
    "clean_homepage": [(" http://a.example ", "http://a.example"), ("WWW.a.example", "WWW.a.example"),
                       ("http://local", None), ("ftp://a.example", None),
                       ("www." + "a" * 300, "www." + "a" * 251), (None, None)],
    "clean_poster_path": [("/a.jpg", "/a.jpg"), ("/a.jpeg", "/a.jpeg"), ("/a.PNG", "/a.PNG"), ("a.jpg", None),
                          ("/a.gif", None), ("/" + "a" * 300 + ".jpg", "/" + "a" * 254), (None, None)],
    "clean_tagline": [(" Run ", "Run"), ("Go", None), ("NaN", None), ("-", None), ("1234", None),
                      ("雨の日", None), ("a" * 300, "a" * 300), ("a" * 301, None), (None, None)],
    "clean_overview": [("a" * 9, None), ("a" * 10, "a" * 10), ("a" * 4000, "a" * 4000), ("a" * 4001, None),
                       (None, None)],
    "clean_list_shape": [(" [{'id': 1}] ", "[{'id': 1}]"), ("[]", None), ("{'id': 1}", None),
                         ("{junk}]", "{junk}]"), ("[junk}]", "[junk}]"), ("[{'id': 1} ]", None), ("", None),
                         (None, None)],
    "clean_epoch": [("1500000000", 1500000000), ("-1", -1), ("1.5", None), ("n/a", None),
                    (" 1270547718", 1270547718), ("1.2345e+09", None), (None, None)],
}


@pytest.mark.parametrize("rule", sorted(CASES))
def test_rule_cases(spark, rule):
    cases = CASES[rule]
    df = spark.createDataFrame([(i, x) for i, (x, _) in enumerate(cases)], "i int, x string")
    got = {r.i: r.y for r in df.select("i", getattr(C, rule)("x").alias("y")).collect()}
    for i, (x, want) in enumerate(cases):
        assert got[i] == want, f"{rule}({x!r}) gave {got[i]!r}, wanted {want!r}"

"""Cell cleansing rules: each maps a raw text ``Column`` to a typed ``Column``.

A rejected or NULL cell gives NULL; no rule ever raises.  "Trimmed" means
leading and trailing spaces (U+0020) removed, which is what ``trim`` does;
tabs and no-break spaces stay.  Lengths count code points.  Text matching
ignores ASCII case.  All rules are built-in expressions, so they run inside
whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Integer text: optional sign and ASCII digits, surrounding white space ignored.
INT_TEXT = r"^\s*[+-]?[0-9]+\s*\z"
# Integer text without white space around it.
BARE_INT_TEXT = r"^[+-]?[0-9]+\z"
# Decimal text accepted for floats: sign, digits and dots, optional exponent.
FLOAT_TEXT = r"^[+-]?[0-9.]+([eE][+-]?[0-9]+)?\z"
# Year-month-day with an optional time tail; year 0000 is not a date.
DATE_TEXT = r"^(?!0000)[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}([ T][0-9:.]+)?\z"

# Placeholder titles that mean "no title".
TITLE_PLACEHOLDERS = ("n/a", "unknown", "nan")
# Statuses and the status group each one belongs to.
STATUS_GROUPS = {
    "released": "released",
    "canceled": "inactive",
    "planned": "active",
    "rumored": "active",
    "in production": "active",
    "post production": "active",
}

MAX_CATALOGUE_ID = 20_000_000


def _col(x) -> Column:
    return F.col(x) if isinstance(x, str) else x


def trimmed(x) -> Column:
    """Leading and trailing spaces removed (spaces only)."""
    return F.trim(_col(x))


def int_text(x, type_name: str = "int", pattern: str = INT_TEXT) -> Column:
    """The text as an integer of ``type_name`` when it is integer text that fits, else NULL."""
    x = _col(x)
    return F.when(x.rlike(pattern), x.try_cast(type_name))


def clean_id(x) -> Column:
    """Catalogue id: integer text from 1 to 20,000,000."""
    i = int_text(x, "int")
    return F.when(i.between(1, MAX_CATALOGUE_ID), i).cast("int")


def clean_imdb_id(x) -> Column:
    """imdb id: untrimmed text starts with 'tt' (any case); trimmed it has 9 or 10
    characters, the last 7 ASCII digits."""
    x = _col(x)
    t = trimmed(x)
    ok = ((F.lower(F.substring(x, 1, 2)) == "tt")
          & F.length(t).between(9, 10)
          & F.substring(t, -7, 7).rlike(r"^[0-9]{7}\z"))
    return F.when(ok, t)


def clean_title(x) -> Column:
    """Title: trimmed, not a placeholder, under 300 characters; empty stays empty."""
    t = trimmed(x)
    return F.when(~F.lower(t).isin(*TITLE_PLACEHOLDERS) & (F.length(t) < 300), t)


def clean_language(x) -> Column:
    """Language code: exactly two ASCII letters, lower-cased."""
    t = trimmed(x)
    return F.when(t.rlike(r"^[A-Za-z]{2}\z"), F.lower(t))


def clean_flag(x) -> Column:
    """Flag: only the words true and false, any case."""
    t = F.lower(trimmed(x))
    return F.when(t.isin("true", "false"), t == "true")


def clean_status(x) -> Column:
    """Status: trimmed and lower-cased; any value is kept."""
    return F.lower(trimmed(x))


def status_group(x) -> Column:
    """Maps the six known statuses to released, active or inactive; others to NULL."""
    s = F.lower(trimmed(x))
    expr = None
    for status, group in STATUS_GROUPS.items():
        expr = (F.when(s == status, group) if expr is None else expr.when(s == status, group))
    return expr


def clean_date(x) -> Column:
    """Release date: year-month-day (optional time tail) that exists."""
    t = trimmed(x)
    return F.when(t.rlike(DATE_TEXT), t.try_cast("date"))


def clean_runtime(x) -> Column:
    """Runtime: integer text from 1 to 600 minutes ('81.0' is not integer text)."""
    i = int_text(trimmed(x), "int", BARE_INT_TEXT)
    return F.when(i.between(1, 600), i)


def clean_money(x) -> Column:
    """Budget or revenue: integer text fitting 64 bits and above 1."""
    n = int_text(trimmed(x), "bigint", BARE_INT_TEXT)
    return F.when(n > 1, n)


def clean_float(x) -> Column:
    """Any finite decimal number; NaN, infinities and suffixed text are rejected."""
    t = trimmed(x)
    d = t.try_cast("double")
    return F.when(t.rlike(FLOAT_TEXT) & (F.abs(d) < F.lit(float("inf"))), d)


def clean_vote_average(x) -> Column:
    """Vote average: a finite number from 0 to 10, then rounded half-up to one decimal."""
    f = clean_float(x)
    return F.when(f.between(0, 10), F.round(f, 1))


def clean_vote_count(x) -> Column:
    """Vote count: integer text of 0 or more fitting 32 bits."""
    i = int_text(trimmed(x), "int", BARE_INT_TEXT)
    return F.when(i >= 0, i)


def clean_homepage(x) -> Column:
    """Homepage: starts with http or www (any case) and contains a dot; cut to 255."""
    t = trimmed(x)
    return F.when(t.rlike(r"(?i)^(http|www)") & t.contains("."), F.substring(t, 1, 255))


def clean_poster_path(x) -> Column:
    """Poster path: starts with '/' and ends in .jpg, .jpeg or .png (any case); cut to 255."""
    t = trimmed(x)
    return F.when(t.rlike(r"(?is)^/.*\.(jpe?g|png)\z"), F.substring(t, 1, 255))


def clean_tagline(x) -> Column:
    """Tagline: 3 to 300 characters, with an ASCII letter, and not 'nan'."""
    t = trimmed(x)
    return F.when(F.length(t).between(3, 300) & t.rlike("[A-Za-z]") & (F.lower(t) != "nan"), t)


def clean_overview(x) -> Column:
    """Overview: 10 to 4,000 characters; longer text is rejected, not cut."""
    t = trimmed(x)
    return F.when(F.length(t).between(10, 4000), t)


def clean_list_shape(x) -> Column:
    """List text shape test: first character '[' or '{' and ending in '}]'.

    Nothing is parsed, so '[]' and lists cut off midway give NULL while lists
    holding Python None or apostrophes pass.
    """
    t = trimmed(x)
    return F.when(F.substring(t, 1, 1).isin("[", "{") & t.endswith("}]"), t)


def clean_epoch(x) -> Column:
    """Rating time: integer text as 64-bit epoch seconds, with no range check."""
    return int_text(x, "bigint")

"""JSON-like list text: the quote swap, the strict validity test and unnesting.

Catalogue lists are written as Python-style text with single quotes.  The
gold extractions swap every ``'`` for ``"`` and use a list only when the
result is exactly one strict JSON value: no trailing content, trailing
commas, NaN, bare ``None`` or Python escapes, and no object repeating a key.
Spark's JSON reader is lenient about several of those (single quotes,
trailing junk), so the test is explicit:

* ``[q]`` must hold exactly one element and ``[q,0]`` exactly two, both
  parsed by the strict JSON reader behind ``json_array_length``; together
  they reject any content after the value;
* ``try_parse_json(q)`` must succeed, which rejects repeated keys.

Elements are read with every field as text and typed afterwards, so a quoted
number still converts and an object-valued name comes out as its JSON text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelhouse.functions.cleanse import INT_TEXT


def _col(x) -> Column:
    return F.col(x) if isinstance(x, str) else x


def quote_swap(x) -> Column:
    """Every ``'`` replaced by ``"``."""
    return F.translate(_col(x), "'", '"')


def is_strict_json(q) -> Column:
    """True when ``q`` is exactly one strict JSON value without repeated keys."""
    q = _col(q)
    one = F.json_array_length(F.concat(F.lit("["), q, F.lit("]"))) == 1
    two = F.json_array_length(F.concat(F.lit("["), q, F.lit(",0]"))) == 2
    return F.coalesce(one & two & F.try_parse_json(q).isNotNull(), F.lit(False))


def element_schema(fields: list[str]) -> str:
    """Array-of-struct DDL with every field read as text."""
    return "array<struct<" + ", ".join(f"`{f}`: string" for f in fields) + ">>"


def parse_swapped_list(x, fields: list[str]) -> Column:
    """The quote-swapped list parsed into ``array<struct<fields...>>`` of text.

    NULL (so unnesting emits nothing) when the swapped text is not strictly
    valid, is not an array, or holds an element that is not an object.
    """
    q = quote_swap(x)
    parsed = F.from_json(q, element_schema(fields))
    objects = ~F.exists(parsed, lambda e: e.isNull())
    return F.when(_col(x).isNotNull() & is_strict_json(q) & objects, parsed)


def int_field(x, type_name: str = "int") -> Column:
    """A JSON field read as text, typed as an integer when it is integer text that fits."""
    x = _col(x)
    return F.when(x.rlike(INT_TEXT), x.try_cast(type_name))


def cut(x, width: int) -> Column:
    """Text cut to its first ``width`` code points."""
    return F.substring(_col(x), 1, width)


def unnest(df: DataFrame, keep: list[str], parsed: Column) -> DataFrame:
    """One row per array element: the ``keep`` columns plus the element's fields.

    Runs as a ``Generate`` inside the scan's stage, so no shuffle.
    """
    return df.select(*keep, F.inline(parsed))

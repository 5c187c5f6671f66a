"""Reading Python-literal list text as JSON, with Spark's own functions.

Credits and catalogue lists are exported as Python literals: strings in
either quote with backslash escapes, ``None``, ``True`` and ``False``.  The
quote swap cannot read those faithfully.  Here one pattern tests that a cell
is a list of flat dicts (or one such dict); the cell is then split into its
strings and the text between them, each is rewritten as JSON, and the parts
are joined again.  ``from_json`` can read the result.

All repetitions in the patterns are possessive: they never go back, so a list
of any length is tested in one pass and a bounded stack.

Strings must stand alone: prefixes (``r'..'``), triple quotes, adjacent
strings and ``\\N{..}`` names are not read.  A repeated key stays repeated.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_GAP = r"[ \t\r\n\f]*+"
_HEX = "[0-9a-fA-F]"
# Half a surrogate pair is no character, so an escape that denotes one voids the cell.
_ESCAPE = (rf"\\(?:x{_HEX}{{2}}|u(?![dD][89a-fA-F]){_HEX}{{4}}"
           rf"|U(?!0000[dD][89a-fA-F])00(?:0{_HEX}|10){_HEX}{{4}}|[^xuUN\r\x00])")


def _string(quote: str) -> str:
    plain = rf"[^{quote}\\\r\n\x00]*+"
    return rf"{quote}{plain}(?:{_ESCAPE}{plain})*+{quote}"


_STRING = f"(?:{_string(chr(39))}|{_string(chr(34))})"
_INTEGER = "[+-]?+(?:0|[1-9][0-9]*+)"
_FLOAT = r"[+-]?+(?:(?:0|[1-9][0-9]*+)(?:\.[0-9]*+)?+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+"


def _flat_dict(number: str) -> str:
    pair = f"{_GAP}{_STRING}{_GAP}:{_GAP}(?:{_STRING}|None|True|False|{number}){_GAP}"
    return rf"\{{(?:{pair}(?:,{pair})*+,?+)?+{_GAP}\}}{_GAP}"


def _list_of(item: str) -> str:
    return rf"\[{_GAP}(?:{item}(?:,{_GAP}{item})*+,?+)?+{_GAP}\]{_GAP}"


_CREDIT_LIST = rf"\A{_GAP}{_list_of(_flat_dict(_INTEGER))}\z"
_LIST_OR_DICT = rf"\A{_GAP}(?:{_list_of(_flat_dict(_FLOAT))}|{_flat_dict(_FLOAT)})\z"
_PARTS = rf"{_STRING}|[^'\"]++"
_STRING_PARTS = rf"\\(?:x{_HEX}{{2}}|u{_HEX}{{4}}|U{_HEX}{{8}}|[0-7]{{1,3}}|[\s\S])|[^\\]++"


def _unescaped(part: Column) -> Column:
    """The text that a backslash escape, or a part without one, stands for."""
    kind = F.substring(part, 2, 1)
    code = F.when(kind.isin("x", "u"), F.substring(part, 3, 4)).otherwise(F.conv(F.substring(part, 2, 3), 8, 16))
    return (F.when(~part.startswith("\\"), part)
            .when(kind.isin("x", "u", *"01234567"), F.decode(F.unhex(F.lpad(code, 4, "0")), "UTF-16BE"))
            .when(kind == "U", F.decode(F.unhex(F.substring(part, 3, 8)), "UTF-32"))
            .when(kind.isin(*"abfnrtv'\"\\"), F.translate(kind, "abfnrtv", "\a\b\f\n\r\t\v"))
            .when(kind == "\n", "")  # a string goes on after a line end that is escaped
            .otherwise(part))


def _json_string(literal: Column) -> Column:
    """A string literal as a JSON string, every apostrophe written as an escape."""
    inner = F.substring(literal, F.lit(2), F.length(literal) - 2)
    parts = F.regexp_extract_all(inner, F.lit(_STRING_PARTS), F.lit(0))
    text = F.when(inner.contains("\\"), F.array_join(F.transform(parts, _unescaped), "")).otherwise(inner)
    listed = F.to_json(F.array(text))
    return F.replace(F.regexp_replace(listed, r"\A\[|\]\z", ""), F.lit("'"), F.lit("\\u0027"))


def _json_between(text: Column) -> Column:
    """What stands between strings (brackets, separators, bare words, numbers) as JSON."""
    text = F.translate(text, " \t\r\n\f", "")
    for old, new in ((",}", "}"), (",]", "]"), ("None", "null"), ("True", "true"), ("False", "false"),
                     (":+", ":"), (":.", ":0."), (":-.", ":-0."), (",", ", "), (":", ": ")):
        text = F.replace(text, F.lit(old), F.lit(new))
    return F.when(text.contains("."), F.regexp_replace(text, r"\.(?![0-9])", ".0")).otherwise(text)


def _as_json(x, accepted: str) -> Column:
    x = F.col(x) if isinstance(x, str) else x
    parts = F.regexp_extract_all(x, F.lit(_PARTS), F.lit(0))
    rewritten = F.transform(parts, lambda p: F.when(p.startswith("'") | p.startswith('"'), _json_string(p))
                            .otherwise(_json_between(p)))
    return F.when(x.rlike(accepted), F.array_join(rewritten, ""))


def list_literal_as_json(x) -> Column:
    """JSON text of a Python literal list of flat dicts whose values are strings, integers,
    None, True or False; NULL otherwise."""
    return _as_json(x, _CREDIT_LIST)


def literal_as_json(x) -> Column:
    """JSON text of a Python literal list of flat dicts or a flat dict, NULL otherwise.

    Keys keep their order, separators are ``', '`` and ``': '``, and every
    apostrophe is written ``\\u0027`` so that the text survives a later quote
    swap.  Numbers may be floats.
    """
    return _as_json(x, _LIST_OR_DICT)

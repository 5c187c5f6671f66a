"""Find and mask credentials in texts.

All rules run in one pass of a combined automaton over the bytes of many
texts.  Only the few lines in which a rule's shortest form ends are then
matched with the rule itself, which gives exact spans.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelhouse.llm.arrow import slices, utf8, with_computed
from reelhouse.llm.automaton import Automaton

SLICE_BYTES = 1 << 20


def either_case(word: str) -> str:
    """A pattern for ``word`` with each ASCII letter in either case."""
    return "".join(f"[{c.lower()}{c.upper()}]" if c.isalpha() else c for c in word)


@dataclass(frozen=True)
class Rule:
    """A kind of secret: leftmost non-overlapping matches of ``pattern`` whose ``group`` has ``least`` characters.

    ``trigger`` is a form, without look-around, that ends somewhere in every
    kept match; the automaton looks for it.  A match lies within a line;
    ``rest`` matches what belongs to the secret after it, over any lines.
    """

    kind: str
    pattern: str
    trigger: str
    group: int = 0
    least: int = 1
    rest: str = ""


_KEY = "|".join(map(either_case, ("password", "passwd", "secret", "token", "api_?key")))
_ASSIGN = rf"""({_KEY})["']?\x20*[:=]\x20*["']?"""
BASE_RULES = (
    Rule("assign", _ASSIGN + r"([A-Za-z0-9+/_.=-]+)", _ASSIGN + r"[A-Za-z0-9+/_.=-]", 2, 12),
    Rule("access", r"AKIA[A-Z0-9]+", r"AKIA[A-Z0-9]", 0, 18),
    Rule("hex", r"[0-9a-f]+", r"[0-9a-f]{16}", 0, 16),
)
# What follows the header of a private key: everything up to its footer, or its lines of base64 if that is missing.
_KEY_BODY = (r"(?s:(?:(?!-----).)*+-----END [A-Z ]*PRIVATE KEY-----)"
             r"|(?:\s*+(?:(?:Proc-Type|DEK-Info):[^\n]*|[A-Za-z0-9+/]{32,}+=*+))*+(?:\s*+[A-Za-z0-9+/]++={1,2})?")
# public prefixes of issued tokens, and the header of a private key
TOKEN_RULES = (
    Rule("github", r"gh[pousr]_[A-Za-z0-9]{36}", r"gh[pousr]_[A-Za-z0-9]"),
    Rule("slack", r"xox[abprs]-[A-Za-z0-9-]{10,}", r"xox[abprs]-"),
    Rule("google", r"AIza[A-Za-z0-9_-]{35}", r"AIza[A-Za-z0-9_-]"),
    Rule("jwt", r"(?<![A-Za-z0-9_-])eyJ[A-Za-z0-9_-]++\.eyJ[A-Za-z0-9_-]++\.[A-Za-z0-9_-]+", r"eyJ[A-Za-z0-9_-]+\.eyJ"),
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----", r"PRIVATE KEY-----", rest=_KEY_BODY),
)
RULES = BASE_RULES + TOKEN_RULES


def _line_spans(line: str, rules: list[tuple[int, Rule, re.Pattern]]) -> list[tuple[int, int, int]]:
    return [(m.start(), place, m.end()) for place, rule, pattern in rules
            for m in pattern.finditer(line) if len(m[rule.group]) >= rule.least]


def find_secrets(docs: DataFrame, text: str, rules: tuple[Rule, ...] = RULES, masked: str | None = None,
                 mask: str = "[SECRET]", keep: list[str] | None = None) -> DataFrame:
    """Add ``secrets``: the (kind, start, end) of every secret, by start and then in the order of ``rules``.

    Positions count code points; ``end`` is exclusive.  A null text counts as
    empty.  With ``masked`` the result also has a column of that name: the text
    with every secret (overlapping ones together) replaced by ``mask``; a null
    text stays null.
    """
    automaton = Automaton({r.kind: r.trigger for r in rules})
    compiled = [(i, r, re.compile(r.pattern)) for i, r in enumerate(rules)]
    rests = {i: re.compile(r.rest.encode()) for i, r in enumerate(rules) if r.rest}

    def compute(texts: pa.Array) -> dict:
        data, starts = utf8(texts)
        found: dict[int, list[tuple[int, int, int]]] = {}
        for first, last in slices(starts, SLICE_BYTES):
            begin = starts[first:last + 1] - starts[first]
            lines = np.full(begin[-1] + last - first, 10, np.uint8)  # each text ends with a line break
            lines[np.arange(begin[-1]) + np.repeat(np.arange(last - first), np.diff(begin))] = data[starts[first]:starts[last]]
            begin = begin + np.arange(last - first + 1)
            at, which = automaton.scan(lines)
            raw = lines.tobytes()
            i = row = 0
            counted = points = 0  # code points of the row's text before byte ``counted``
            while i < len(at):
                start, end = raw.rfind(b"\n", 0, at[i]) + 1, raw.find(b"\n", at[i])
                after = int(np.searchsorted(at, end))
                kinds = int(np.bitwise_or.reduce(which[i:after]))
                new_row = int(np.searchsorted(begin, start, "right")) - 1
                if new_row != row or not counted:
                    row, counted, points = new_row, int(begin[new_row]), 0
                points += len(raw[counted:start].decode())
                counted = start
                line = raw[start:end].decode()
                spans = _line_spans(line, [c for c in compiled if kinds >> c[0] & 1])
                for n, (s, k, e) in enumerate(spans):
                    if k in rests:
                        rest = rests[k].match(raw, start + len(line[:e].encode()), int(begin[row + 1]) - 1)
                        spans[n] = s, k, e + (len(rest[0].decode()) if rest else 0)
                if spans:
                    found.setdefault(first + row, []).extend((s + points, k, e + points) for s, k, e in sorted(spans))
                i = after
        secrets = [[{"kind": rules[k].kind, "start": s, "end": e} for s, k, e in found.get(i, ())]
                   for i in range(len(texts))]
        made = {"secrets": secrets}
        if masked:
            made[masked] = [_mask(t.as_py(), found[i], mask) if i in found else t for i, t in enumerate(texts)]
            made[masked] = [t.as_py() if isinstance(t, pa.Scalar) else t for t in made[masked]]
        return made

    fields = "secrets array<struct<kind: string, start: long, end: long>>" + (f", {masked} string" if masked else "")
    return with_computed(docs, text, fields, compute, keep)


def _mask(text: str, spans: list[tuple[int, int, int]], mask: str) -> str:
    parts, done = [], 0
    for start, _, end in spans:
        if start >= done:
            parts += [text[done:start], mask]
        done = max(done, end)
    return "".join(parts) + text[done:]


def span_list(secrets: Column) -> Column:
    """The spans as text: ``kind:start:end``, comma-joined."""
    return F.concat_ws(",", F.transform(secrets, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])))

"""Repair the order of roles in conversations by the fewest edits.

A well-formed conversation is empty, or an optional system turn followed by
pairs of a user and an assistant turn.  A generalised LR parser reads the turns
and, beside shifting a turn as it is, tries to delete it, to give it another
role and to insert missing ones.  All attempts live in one graph-structured
stack.  Under this grammar the top of a stack settles what lies below it, so
attempts with equal tops merge into the cheapest, and a handful remain.

A conversation may hold any share of all turns:

* Turns are compared and parsed by a digest.  Equal ones collapse before they
  are shuffled, and sorted ranges of turns, not conversations, form the tasks.
* A stretch of turns is parsed from every top that its past could have left.
  The results are then chained per conversation.
* Texts are shuffled once.  They stream through a task in order, one batch at a
  time, beside the edits found before.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import groupby, islice

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from reelhouse.llm.arrow import bound_batches

# The LR automaton of  dialogue -> pairs | nothing,  pairs -> s u a | u a | pairs u a.
SHIFT = {(0, "s"): 3, (0, "u"): 2, (3, "u"): 6, (1, "u"): 4, (2, "a"): 5, (6, "a"): 8, (4, "a"): 7}
REDUCE = {5: 2, 8: 3, 7: 3}  # states that end a production, and how many symbols it has
PAIRS = 1  # the state after ``pairs`` at the bottom of the stack
ACCEPTED = (0, PAIRS)

DELETE_COST, REROLE_COST, INSERT_COST, TRUNCATED_COST = 4, 3, 3, 3
STRETCH = 1000  # turns that are parsed at once
ROLES = {"u": "user", "a": "assistant"}

Stack = tuple  # (state, the stack below it)
Tops = dict[int, tuple[int, str, Stack]]  # cost, edits so far and stack by state


def _shift(stack: Stack, role: str) -> Stack | None:
    """The stack after a turn of ``role``, with finished productions reduced; None where it may not follow."""
    state = SHIFT.get((stack[0], role))
    if state is None:
        return None
    stack = (state, stack)
    if state in REDUCE:
        for _ in range(REDUCE[state]):
            stack = stack[1]
        stack = (PAIRS, stack)
    return stack


def _stacks() -> dict[int, Stack]:
    """Every stack that turns can lead to, by its top."""
    found, open_ends = {}, [(0, None)]
    while open_ends:
        stack = open_ends.pop()
        if stack and stack[0] not in found:
            found[stack[0]] = stack
            open_ends += [_shift(stack, r) for r in "sua"]
    return found


STACKS = _stacks()


def _merge(tops: Tops, cost: int, edits: str, stack: Stack | None) -> bool:
    """Add an attempt unless it is impossible or one with an equal top is as good."""
    if stack is None or (stack[0] in tops and tops[stack[0]][:2] <= (cost, edits)):
        return False
    tops[stack[0]] = (cost, edits, stack)
    return True


def _with_inserts(tops: Tops) -> Tops:
    """The attempts, and those that go on with inserted turns."""
    tops, changed = dict(tops), True
    while changed:
        changed = False
        for cost, edits, stack in list(tops.values()):
            for role in ROLES:
                changed |= _merge(tops, cost + INSERT_COST, edits + "I", _shift(stack, role))
    return tops


def _read_turn(tops: Tops, role: str, faulty: bool, truncated: bool, repeats: int) -> Tops:
    """The attempts after one turn and ``repeats`` copies of it, which have to go, as it has to if ``faulty``."""
    after: Tops = {}
    again, again_cost = "D" * repeats, DELETE_COST * repeats
    for cost, edits, stack in _with_inserts(tops).values():
        _merge(after, cost + DELETE_COST + again_cost, edits + "D" + again, stack)
        if not faulty:
            cost += again_cost + (TRUNCATED_COST if truncated else 0)
            _merge(after, cost, edits + "K" + again, _shift(stack, role))
            for other in ROLES:
                _merge(after, cost + REROLE_COST, edits + "R" + again, _shift(stack, other))
    return after


def _cheapest(tops: Tops) -> tuple[int, str]:
    """Cost and edits of the best attempt that ends in a well-formed conversation."""
    return min(top[:2] for state, top in _with_inserts(tops).items() if state in ACCEPTED)


# ---------------------------------------------------------------- stretches of turns

COUNTS = ("blank", "duplicate", "truncated", "illegal", "turns")
STRETCH_DDL = ("conversation {key}, part int, place int, blank long, duplicate long, truncated long, illegal long, "
               "turns long, first_turn {turn}, last_turn {turn}, first_role string, last_role string, "
               "entries array<int>, exits array<int>, costs array<long>, edits array<string>")
PLAN_DDL = ("conversation {key}, gaps long, blank long, duplicate long, truncated long, illegal long, "
            "cost long, audit string")


def _legal(first: str, second: str) -> bool:
    return first + second in ("su", "ua", "au")


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        yield from batch.to_pylist()


def _batches(rows: Iterator[dict], schema: pa.Schema, size: int = 1000) -> Iterator[pa.RecordBatch]:
    """Rows as Arrow batches of bounded length."""
    held = []
    for row in rows:
        held.append(row)
        if len(held) == size:
            yield pa.RecordBatch.from_pylist(held, schema)
            held = []
    if held:
        yield pa.RecordBatch.from_pylist(held, schema)


def _parse_stretch(rows: list[dict], place: int, starts: bool) -> dict:
    """What one stretch of a conversation counts and does to each top; ``starts`` if nothing came before it."""
    out = dict.fromkeys(COUNTS, 0) | {"conversation": rows[0]["conversation"], "part": rows[0]["part"], "place": place}
    tops = {entry: {entry: (0, "", STACKS[entry])} for entry in ([0] if starts else STACKS)}
    last_role = last_turn = None
    for row in rows:
        role, copies = row["role"][:1], row["copies"]
        faulty = row["blank"] or not row["first"]
        kept = 0 if faulty else 1
        out["blank"] += copies if row["blank"] else 0
        out["duplicate"] += 0 if row["blank"] else copies - kept
        out["truncated"] += kept * row["truncated"]
        out["illegal"] += copies - 1 + (last_role is not None and not _legal(last_role, role))
        out["turns"] += row["turn"] is not None and row["turn"] != last_turn
        last_role, last_turn = role, row["turn"]
        tops = {e: _read_turn(t, role, faulty, row["truncated"], copies - 1) for e, t in tops.items()}
    known = [r["turn"] for r in rows if r["turn"] is not None]
    ways = [(e, state, cost, edits) for e, t in tops.items() for state, (cost, edits, _) in t.items()]
    return out | {"first_turn": min(known, default=None), "last_turn": max(known, default=None),
                  "first_role": rows[0]["role"][:1], "last_role": last_role,
                  **dict(zip(("entries", "exits", "costs", "edits"), map(list, zip(*ways))))}


def _chain(stretches: Iterator[dict]) -> dict:
    """Counts, cost and edits of one conversation from its stretches in order."""
    tops: Tops = {0: (0, "", STACKS[0])}
    out, last = dict.fromkeys(COUNTS, 0), None
    low = high = None
    for part in stretches:
        after: Tops = {}
        for entry, state, cost, edits in zip(*[part[n] for n in ("entries", "exits", "costs", "edits")]):
            if entry in tops:
                _merge(after, tops[entry][0] + cost, tops[entry][1] + edits, STACKS[state])
        tops = after
        for name in COUNTS:
            out[name] += part[name]
        if last is not None:
            out["illegal"] += not _legal(last["last_role"], part["first_role"])
            out["turns"] -= part["first_turn"] is not None and part["first_turn"] == high
        low = part["first_turn"] if low is None else low
        high = part["last_turn"] if part["last_turn"] is not None else high
        last = part
    cost, edits = _cheapest(tops)
    gaps = 0 if low is None else high - low + 1 - out.pop("turns")
    return out | {"conversation": last["conversation"], "gaps": gaps, "cost": cost, "audit": edits}


# ---------------------------------------------------------------- operators


def _prepared(df: DataFrame, conversation: str, turn: str, role: str, text: str) -> DataFrame:
    """The four columns under fixed names, nulls in role and text empty, and a digest of the text."""
    text = F.coalesce(F.col(text), F.lit(""))
    return df.select(F.col(conversation).alias("conversation"), F.col(turn).alias("turn"),
                     F.coalesce(F.col(role), F.lit("")).alias("role"), text.alias("text"), F.unhex(F.md5(text)).alias("digest"))


ORDER = ["turn", "role", "digest"]


def plan_repairs(df: DataFrame, conversation: str, turn: str, role: str, text: str) -> DataFrame:
    """Per conversation: faults, and the cheapest edits that make its roles well-formed.

    Turns are read by number, nulls first; those of equal number by role, then
    by a digest of the text.  A turn without any visible character is ``blank``,
    one whose role and text came before is a ``duplicate``, and one whose last
    visible character is none of ``.!?`` is ``truncated``; the first that holds
    counts.  ``illegal`` counts neighbours whose roles may not follow each other,
    ``gaps`` the missing numbers.  Roles are told apart by their first letter; an
    empty or null role fits nowhere.  ``audit`` has one letter per edit: K keeps a turn,
    R changes its role, D deletes it, I inserts an empty one.  Blank turns and
    duplicates have to go.  Equal costs are settled by the smaller audit.

    An audit is a cell, so a conversation has at most 2 billion turns.
    """
    bound_batches(df.sparkSession)
    last = F.right(F.rtrim("text", F.lit(" \t\n\v\f\r")), F.lit(1))
    turns = (_prepared(df, conversation, turn, role, text)
             .select("conversation", "turn", "role", "digest", (last == "").alias("blank"),
                     (~last.isin("", ".", "!", "?")).alias("truncated"))
             .groupBy("conversation", "turn", "role", "digest", "blank", "truncated").agg(F.count(F.lit(1)).alias("copies")))
    # A message counts where its role and text come first.  That row is found by an aggregate and
    # marked by a second one, since a join or window would gather a message repeated in many turns.
    message = ["conversation", "role", "digest", "blank", "truncated"]
    first = turns.groupBy(*message).agg(F.min(F.struct("turn")).alias("at")).select(
        "conversation", "at.turn", *message[1:], F.lit(0).cast("long").alias("copies"), F.lit(True).alias("first"))
    marked = (turns.withColumn("first", F.lit(False)).unionByName(first)
              .groupBy(*message, "turn").agg(F.sum("copies").alias("copies"), F.max("first").alias("first")))

    kinds = {"key": marked.schema["conversation"].dataType.simpleString(), "turn": marked.schema["turn"].dataType.simpleString()}
    stretch_type, plan_type = (T.StructType.fromDDL(d.format(**kinds)) for d in (STRETCH_DDL, PLAN_DDL))
    ordered = (marked.repartitionByRange("conversation", *ORDER).sortWithinPartitions("conversation", *ORDER)
               .withColumn("part", F.spark_partition_id()))
    stretches = ordered.mapInArrow(_stretch_parser(stretch_type), stretch_type)
    return (stretches.repartition("conversation").sortWithinPartitions("conversation", "part", "place")
            .mapInArrow(_plan_maker(plan_type), plan_type).withColumnRenamed("conversation", conversation))


def _stretch_parser(schema: T.StructType):
    """Turns sorted by conversation to stretches of them."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def stretches() -> Iterator[dict]:
            for n, (_, turns) in enumerate(groupby(_rows(batches), key=lambda r: r["conversation"])):
                place = 0
                while held := list(islice(turns, STRETCH)):
                    # The first conversation of a range may have begun in the range before.
                    yield _parse_stretch(held, place, starts=n > 0 and place == 0)
                    place += 1
        yield from _batches(stretches(), to_arrow_schema(schema))
    return run


def _plan_maker(schema: T.StructType):
    """Stretches sorted by conversation and place to one plan per conversation."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conversations = groupby(_rows(batches), key=lambda r: r["conversation"])
        yield from _batches((_chain(parts) for _, parts in conversations), to_arrow_schema(schema))
    return run


def _apply_edits(audit: str, turns: Iterator[dict]) -> Iterator[dict]:
    """The repaired turns of one conversation."""
    last = ""
    for edit in audit:
        turn = {"text": ""} if edit == "I" else next(turns)
        if edit == "D":
            continue
        role = turn["role"] if edit == "K" else ROLES["a" if last == "u" else "u"]
        last = role[:1]
        yield {"edit": edit, "role": role, "text": turn["text"]}


def _with_plans(df: DataFrame, plans: DataFrame, columns: tuple[str, str, str, str], ddl: str, make) -> DataFrame:
    """``make(plan, repaired turns)`` for every conversation, whose turns follow its plan through one task."""
    bound_batches(df.sparkSession)
    turns, conversation = _prepared(df, *columns), columns[0]
    plan = F.struct(*[F.col(f"`{c}`") for c in plans.columns if c != conversation])
    rows = plans.select(F.col(conversation).alias("conversation"), plan.alias("plan")).unionByName(turns, allowMissingColumns=True)
    ordered = (rows.repartition("conversation").sortWithinPartitions("conversation", F.col("plan").isNull(), *ORDER)
               .select("conversation", "plan", "role", "text"))
    kind = turns.schema["conversation"].dataType.simpleString()
    schema = T.StructType.fromDDL(f"conversation {kind}, {ddl}")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def made() -> Iterator[dict]:
            for key, found in groupby(_rows(batches), key=lambda r: r["conversation"]):
                plan = next(found)["plan"]
                for row in make(plan, _apply_edits(plan["audit"], found)):
                    yield {"conversation": key, **row}
        yield from _batches(made(), to_arrow_schema(schema))

    return ordered.mapInArrow(run, schema).withColumnRenamed("conversation", conversation)


def repaired_turns(df: DataFrame, plans: DataFrame, conversation: str, turn: str, role: str, text: str) -> DataFrame:
    """The turns of the repaired conversations: conversation, ``place`` from 0, ``edit``, ``role`` and ``text``.

    ``plans`` comes from ``plan_repairs`` over the same turns.
    """
    def make(plan: dict, turns: Iterator[dict]) -> Iterator[dict]:
        for place, row in enumerate(turns):
            yield {"place": place, **row}

    return _with_plans(df, plans, (conversation, turn, role, text), "place long, edit string, role string, text string", make)


def repaired_digests(df: DataFrame, plans: DataFrame, conversation: str, turn: str, role: str, text: str) -> DataFrame:
    """``plans`` with ``repaired_sha256``, the hash of a repaired conversation's ``role:text`` lines.

    A hash reads its input in order, so the texts of one conversation pass through
    one task, however many they are; it holds one batch of them at a time.
    """
    def make(plan: dict, turns: Iterator[dict]) -> Iterator[dict]:
        digest = hashlib.sha256()
        for place, row in enumerate(turns):
            digest.update(f"{'\n' if place else ''}{row['role']}:{row['text']}".encode())
        yield plan | {"repaired_sha256": digest.hexdigest()}

    ddl = PLAN_DDL.split(", ", 1)[1] + ", repaired_sha256 string"
    return _with_plans(df, plans, (conversation, turn, role, text), ddl, make)

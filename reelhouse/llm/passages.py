"""Find passages that repeat, exactly or nearly, across documents.

A document is a sequence of hashed word shingles.  Two passages that are long
and similar enough differ in few places, so between two of these stands a run
of shingles that both have word for word.  Its least length follows from the
wanted length and similarity (``shared_run``).  Of every run that long at least
one shorter piece is picked by its hash (winnowing), the same in each document,
so documents with such passages always have a picked piece in common.

All documents with an equal piece are compared, but copies only once: where the
text around the piece is equal as far as a passage could reach, each document is
joined with the first one, which stands for all in further comparisons.  Where two
documents have a whole passage around the piece in common and differ beyond it,
each is joined with the first document that has this passage.  The shingles of both
stretches are then compared, and every passage in them that is long and similar
enough is returned.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelhouse.llm.arrow import ranges, slices, small_side, utf8
from reelhouse.llm.hashing import words, xxh64
from reelhouse.session import checkpoint_dir

SHINGLE = 5
SLICE_BYTES = 1 << 19
GRID = 64  # compared stretches begin and end at multiples of so many shingles
CUTS = 4
PIECE = ["hash", "doc", "place", "reach", "around", "stretches", "others"]
PAIRS = 1 << 20  # pairs of rows made at a time
_PLACE = np.uint64(0xFFFFFFFF)
_ODD = np.random.default_rng(11).integers(1, 1 << 63, 16, np.uint64) * np.uint64(2) + np.uint64(1)
_BASE = _ODD[-3]
_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))


def shingle_hashes(data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the word shingles of texts given as bytes, and where each text's begin."""
    plain, first, last, of_text = words(data, starts)
    number = np.maximum(np.diff(of_text) - SHINGLE + 1, 0)
    word = xxh64(plain, first, last, 0)
    mixed = word[:max(len(word) - SHINGLE + 1, 0)].copy()
    for step in range(1, SHINGLE):
        mixed *= _ODD[-1]
        mixed += word[step:step + len(mixed)]
    mixed ^= mixed >> np.uint64(32)
    mixed *= _ODD[-2]
    return mixed[ranges(of_text[:-1], number)], np.concatenate([[0], np.cumsum(number)])


def shared_run(least: int, similarity: float) -> int:
    """Shingles in a row that any two similar passages share, if one of them has ``least`` shingles or more.

    A changed word costs each side four shingles at least.  With ``breaks`` such places in ``size`` shingles, a
    share of ``similarity`` of all ``size + 4 * breaks`` different ones is common, in ``breaks + 1`` runs or fewer.
    """
    runs = []
    for breaks in range(least):
        size = max(least, (SHINGLE - 1) * breaks * (1 + similarity) / max(1 - similarity, 1e-9))
        runs.append(similarity * (size + (SHINGLE - 1) * breaks) / (breaks + 1))
    return max(1, ceil(min(runs) - 1e-6))


def long_stretches(starts: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray]:
    """Which places begin a stretch of ``least`` items within their text, and which of these are their text's first."""
    inside, first = np.zeros(starts[-1], bool), np.zeros(starts[-1], bool)
    for begin, end in zip(starts[:-1], starts[1:]):
        if end - begin >= least:
            inside[begin:end - least + 1] = first[begin] = True
    return inside, first


def smallest(hashes: np.ndarray, least: int) -> np.ndarray:
    """The smallest hash of each stretch of ``least`` items, with its place in the low half; the leftmost of equal ones."""
    low, length = hashes & ~_PLACE, 1
    low |= np.arange(len(hashes), dtype=np.uint64)
    while 2 * length <= least and len(low) > length:
        low, length = np.minimum(low[:-length], low[length:]), 2 * length
    if length < least and len(low) > least - length:
        low = np.minimum(low[:length - least], low[least - length:])
    return low


def changes(low: np.ndarray, stretches: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    """Which stretches have another smallest hash than the one before them in their text."""
    inside, first = stretches
    new = first[:len(low)].copy()
    new[1:] |= low[1:] != low[:-1]
    return new & inside[:len(low)]


def _pieces(docs: DataFrame, key: str, text: str, least: int, similarity: float) -> DataFrame:
    """Picked pieces of every document: hash, doc, place, how far a passage around it may reach back (high half) and on
    (low half), a hash of the text so far, and hashes of four stretches of ``least`` shingles around it, two in a number.

    Where a text repeats itself the same piece is picked again and again; the first and the last one stand for all.
    """
    run_length = shared_run(least, similarity)
    size = max(1, run_length // 2)
    cuts = np.linspace(0, max(least - size, 0), CUTS).astype(np.int64)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = batch.column(0).to_numpy(zero_copy_only=False)
            data, starts = utf8(batch.column(1))
            for a, b in slices(starts, SLICE_BYTES):
                hashes, begins = shingle_hashes(data[starts[a]:starts[b]], starts[a:b + 1] - starts[a])
                if len(hashes) < run_length:
                    continue
                powers = np.cumprod(np.full(len(hashes), _BASE))
                total = np.concatenate([[np.uint64(0)], np.cumsum(hashes * powers)])
                inverse = np.concatenate([[np.uint64(1)], np.cumprod(np.full(len(hashes), _INVERSE))])

                def stretch(first: np.ndarray, last: np.ndarray) -> np.ndarray:
                    mixed = (total[last] - total[first]) * inverse[first]
                    mixed ^= mixed >> np.uint64(32)
                    return mixed * _ODD[0]

                at = np.arange(len(hashes) - size + 1)
                piece = stretch(at, at + size)
                low = smallest(piece, run_length - size + 1)
                place = np.unique((low[changes(low, long_stretches(begins, run_length))] & _PLACE).astype(np.int64))
                owner = np.searchsorted(begins, place, "right") - 1
                new = np.ones(len(place) + 1, bool)
                new[1:-1] = (piece[place[1:]] != piece[place[:-1]]) | (owner[1:] != owner[:-1])
                first, last = place[new[:-1]], place[new[1:]]
                more = last > first
                owner = np.concatenate([owner[new[:-1]], owner[new[:-1]][more]])
                place = np.concatenate([first, last[more]])
                left = np.maximum(np.concatenate([first, first[more]]) - 2 * least, begins[owner])
                right = np.minimum(np.concatenate([last, last[more]]) + size + 2 * least, begins[owner + 1])
                around = stretch(left, right) + (place - left).astype(np.uint64) * _ODD[1]
                columns = [piece[place].view(np.int64), keys[a + owner].astype(np.int64), place - begins[owner],
                           place - left << 32 | right - 1 - place, around.view(np.int64)]
                halves = []
                for i, cut in enumerate(cuts):
                    inside = (place - cut >= begins[owner]) & (place - cut + least <= begins[owner + 1])
                    begin = np.where(inside, place - cut, left)
                    whole = np.where(inside, stretch(begin, np.where(inside, begin + least, right)), around * _ODD[2 + i])
                    halves.append(whole >> np.uint64(32))
                columns += [(one << np.uint64(32) | two).view(np.int64) for one, two in (halves[:2], halves[2:])]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], PIECE)

    return (docs.where(F.col(key).isNotNull() & F.col(text).isNotNull()).select(key, text)
            .mapInArrow(run, ", ".join(f"{c} long" for c in PIECE)))


def _pairs(rows: dict[str, np.ndarray]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Which rows of equal hashes to compare; ``rows`` has whole groups, sorted by hash, text around and document."""
    new = np.ones(len(rows["hash"]), bool)
    new[1:] = (rows["hash"][1:] != rows["hash"][:-1]) | (rows["around"][1:] != rows["around"][:-1])
    different = np.flatnonzero(new)
    copies = np.flatnonzero(~new)
    yield different[np.cumsum(new)[copies] - 1], copies

    different = different[np.lexsort((rows["doc"][different], rows["hash"][different]))]
    group = rows["hash"][different]
    first = np.searchsorted(group, group, "left")
    stretches = [half for c in ("stretches", "others") for half in (rows[c][different] >> 32, rows[c][different] & 0xFFFFFFFF)]
    here = np.arange(len(different))
    for column in stretches:
        order = np.lexsort((here, column, group))
        begins = np.ones(len(order), bool)
        begins[1:] = (group[order][1:] != group[order][:-1]) | (column[order][1:] != column[order][:-1])
        holder = order[begins][np.cumsum(begins) - 1]
        yield different[holder[~begins]], different[order[~begins]]
    for a, b in slices(np.concatenate([[0], np.cumsum(here - first)]), PAIRS):
        earlier = ranges(first[a:b], (here - first)[a:b])
        later = np.repeat(here[a:b], (here - first)[a:b])
        apart = np.ones(len(later), bool)
        for column in stretches:
            apart &= column[earlier] != column[later]
        yield different[earlier[apart]], different[later[apart]]


def _joined(pieces: DataFrame) -> DataFrame:
    """Where the surroundings of equal pieces overlap in two documents, for all that are to be compared."""
    def overlaps(rows: dict[str, np.ndarray]) -> Iterator[pa.RecordBatch]:
        same = rows["hash"][1:] == rows["hash"][:-1]
        several = np.concatenate([same, [False]]) | np.concatenate([[False], same])
        rows = {n: c[several] for n, c in rows.items()}
        for a, b in _pairs(rows):
            fit = rows["doc"][a] != rows["doc"][b]
            a, b = a[fit], b[fit]
            a, b = np.where(rows["doc"][a] < rows["doc"][b], [a, b], [b, a])
            place, one, two = rows["place"][b], rows["reach"][a], rows["reach"][b]
            yield pa.RecordBatch.from_arrays(
                [pa.array(rows["doc"][a]), pa.array(rows["doc"][b]), pa.array((place - rows["place"][a]).astype(np.int32)),
                 pa.array((place - np.minimum(one >> 32, two >> 32)).astype(np.int32)),
                 pa.array((place + np.minimum(one & 0xFFFFFFFF, two & 0xFFFFFFFF)).astype(np.int32))],
                ["a", "b", "shift", "begin", "end"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []  # the group that may go on in the next batch
        for batch in batches:
            if not batch.num_rows:
                continue
            hashes = batch.column(0).to_numpy()
            cut = int(np.searchsorted(hashes, hashes[-1], "left"))
            if cut or held and held[-1].column(0)[-1].as_py() != hashes[0]:
                yield from overlaps(_columns([*held, batch.slice(0, cut)]))
                held = []
            held.append(batch.slice(cut))
        if held:
            yield from overlaps(_columns(held))

    def _columns(batches: list[pa.RecordBatch]) -> dict[str, np.ndarray]:
        return {n: np.concatenate([b.column(i).to_numpy() for b in batches]) for i, n in enumerate(PIECE)}

    return (pieces.repartition("hash").sortWithinPartitions("hash", "around", "doc", "place")
            .mapInArrow(run, "a long, b long, shift int, begin int, end int"))


def _stretches(overlaps: DataFrame) -> DataFrame:
    """Stretches of two documents that the overlapping surroundings of equal pieces cover."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, begin, end, shifts = None, 0, 0, (0, 0)

        def stretch() -> Iterator[tuple]:
            if current:
                grid = lambda low, high: (max(low, 0) // GRID * GRID, -(-(high + 1) // GRID) * GRID)
                yield (*current[:2], *grid(begin - shifts[1], end - shifts[0]), *grid(begin, end))

        for batch in batches:
            out: list[tuple] = []
            for a, b, band, shift, low, high in zip(*(c.to_pylist() for c in batch.columns)):
                if (a, b, band) != current or low > end:
                    out += stretch()
                    current, begin, end, shifts = (a, b, band), low, high, (shift, shift)
                end = max(end, high)
                shifts = min(shifts[0], shift), max(shifts[1], shift)
            yield _rows(out)
        yield _rows(list(stretch()))

    def _rows(rows: list[tuple]) -> pa.RecordBatch:
        columns = list(zip(*rows)) or [[]] * 6
        return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["a", "b", "a_from", "a_to", "b_from", "b_to"])

    band = F.floor((F.col("shift") + 8) / 16).alias("band")  # a few inserted or missing words shift a passage little
    return (overlaps.select("a", "b", band, "shift", "begin", "end")
            .repartition("b", "a").sortWithinPartitions("a", "b", "band", "begin")
            .mapInArrow(run, "a long, b long, a_from long, a_to long, b_from long, b_to long").distinct())


def _contents(docs: DataFrame, key: str, text: str, stretches: DataFrame) -> DataFrame:
    """Shingle hashes of every stretch (doc, from, to) of the documents."""
    asked = (stretches.select(F.col("a").alias("doc"), F.col("a_from").alias("from"), F.col("a_to").alias("to"))
             .union(stretches.select("b", "b_from", "b_to")).distinct()
             .groupBy("doc").agg(F.collect_list(F.struct("from", "to")).alias("parts")))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, starts = utf8(batch.column(1))
            for doc, parts, begin, end in zip(batch.column(0).to_pylist(), batch.column(2).to_pylist(), starts, starts[1:]):
                hashes, _ = shingle_hashes(data[begin:end], np.array([0, end - begin]))
                short = (hashes >> np.uint64(32)).astype(np.uint32).view(np.int32)
                for part in parts:
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([doc]), pa.array([part["from"]]), pa.array([part["to"]]),
                         pa.array([short[part["from"]:part["to"]]], pa.list_(pa.int32()))], ["doc", "from", "to", "shingles"])

    return (docs.where(F.col(text).isNotNull()).select(F.col(key).cast("long").alias("doc"), F.col(text).alias("text"))
            .join(small_side(asked.checkpoint()), "doc").select("doc", "text", "parts")
            .mapInArrow(run, "doc long, `from` long, `to` long, shingles array<int>"))


def _nearest(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Where each item of ``b`` stands in ``a``, or -1; of several places, the one that best continues those around it."""
    order = np.argsort(a, kind="stable")
    first, last = (np.searchsorted(a[order], b, side) for side in ("left", "right"))
    here = np.arange(len(b))
    place = np.where(last > first, order[np.minimum(first, len(a) - 1)], -1)
    several = np.flatnonzero(last - first > 1)
    if len(several):
        single = np.flatnonzero(last - first == 1)
        shift = (place - here)[single[np.maximum(np.searchsorted(single, several) - 1, 0)]] if len(single) else 0
        group = np.searchsorted(a[order], a[order], "left") * len(a) + order
        wanted = np.clip(several + shift, 0, len(a) - 1)
        after = np.searchsorted(group, first[several] * len(a) + wanted)
        before = order[np.maximum(after - 1, first[several])]
        after = order[np.minimum(after, last[several] - 1)]
        place[several] = np.where(np.abs(after - wanted) <= np.abs(before - wanted), after, before)
    return place


def _rising(values: np.ndarray) -> np.ndarray:
    """Indices of a longest strictly rising subsequence."""
    if (values[1:] > values[:-1]).all():
        return np.arange(len(values))
    tails, ends, before = [], [], []
    for i, value in enumerate(values.tolist()):
        at = bisect_left(tails, value)
        before.append(ends[at - 1] if at else -1)
        tails[at:at + 1], ends[at:at + 1] = [value], [i]
    chain, i = [], ends[-1]
    while i >= 0:
        chain.append(i)
        i = before[i]
    return np.array(chain[::-1])


def _longest(place: np.ndarray, low: int, high: int, similarity: float, least: int) -> tuple[int, int, int, int] | None:
    """The longest passage that is similar enough, as begin and end in ``a`` and in ``b``.

    ``place`` has the rising places in ``a[low:high]`` of the items of ``b``, -1 for differing ones.
    Ends that mostly differ are cut off again as far as ``least`` items remain.
    """
    hits = np.flatnonzero(place >= 0)
    if len(hits) < similarity * least:
        return None
    at = np.arange(len(place) + 1)
    count = np.concatenate([[0], np.cumsum(place >= 0)])
    after, before = hits[np.minimum(count, len(hits) - 1)], hits[np.maximum(count - 1, 0)]
    begin = np.maximum.accumulate(np.clip(place[after] - after + at, low, high))
    end = np.minimum.accumulate(np.clip(place[before] - before + at, low, high)[::-1])[::-1]
    # similar enough: (1 + similarity) * common >= similarity * (length in a + length in b)
    opened = (1 + similarity) * count - similarity * (at + begin) - 1e-6
    closed = np.maximum.accumulate(((1 + similarity) * count - similarity * (at + end))[::-1])[::-1]
    stop = np.maximum(np.searchsorted(-closed, -opened, "right") - 1, 0)
    size = np.where(np.maximum(stop - at, end[stop] - begin) >= least, stop - at + end[stop] - begin, 0)
    p = int(np.argmax(size))
    if not size[p]:
        return None
    q = int(stop[p])
    gain = max(4, 1 + 1 / similarity) * count
    lowest = np.minimum.accumulate((gain - at - begin)[p:q + 1])
    latest = np.maximum(at - least, np.searchsorted(begin, end - least, "right") - 1)[p:q + 1] - p
    latest = np.minimum(latest, np.arange(q - p + 1))
    worth = np.where(latest >= 0, (gain - at - end)[p:q + 1] - lowest[np.maximum(latest, 0)], -np.inf)
    q = p + int(np.argmax(worth))
    p += int(np.flatnonzero((gain - at - begin)[p:p + latest[q - p] + 1] == lowest[latest[q - p]])[-1])
    return int(begin[p]), int(end[q]), p, q


def matches(a: np.ndarray, b: np.ndarray, similarity: float, least: int) -> list[tuple[int, int, int, int, float]]:
    """All passages of ``least`` shingles or more in which ``a`` and ``b`` agree, the longest first.

    Each is given by where it begins and ends in ``a`` and in ``b``, and its
    Jaccard similarity.  One of the two sides has the wanted length.
    """
    if len(a) >= least and np.array_equal(a, b):
        return [(0, len(a), 0, len(b), 1.0)]
    found = []

    def search(place: np.ndarray) -> None:
        open_ends = [(place, 0, 0, len(a))]  # what is left before, between and after the passages found
        while open_ends:
            place, offset, low, high = open_ends.pop()
            for strict in (similarity, (1 + similarity) / 2, 1):  # repeated shingles can make the sets less alike
                part = _longest(place, low, high, strict, least)
                if not part:
                    break
                begin, end, p, q = part
                one, two = np.unique(a[begin:end]), np.unique(b[offset + p:offset + q])
                both = len(np.intersect1d(one, two, assume_unique=True))
                alike = both / (len(one) + len(two) - both)
                if alike >= similarity:
                    found.append((begin, end, offset + p, offset + q, alike))
                    open_ends += [(place[q:], offset + q, end, high), (place[:p], offset, low, begin)]
                    break

    place = _nearest(a, b) if len(a) else np.full(len(b), -1)
    while len(hits := np.flatnonzero(place >= 0)) >= similarity * least:
        chain = hits[_rising(place[hits])]
        if len(chain) < similarity * least:
            break
        rising = np.full(len(b), -1)
        rising[chain] = place[chain]
        search(rising)
        place[chain] = -1  # passages that stand in another order are found next
    return found


def repeated_passages(docs: DataFrame, key: str, text: str, words_least: int = 50, similarity: float = 0.8) -> DataFrame:
    """Passages of ``words_least`` words or more that two documents share with at least this ``similarity``.

    Returns (doc_id, start, words, other_id, other_start, other_words,
    similarity), positions in words; ``other_id`` is the smaller key.  An equal
    passage in many documents links each of them to the first one that has it, so
    all are connected; differing near copies are all compared.  Similarity is
    that of the sets of five-word shingles.  Rows with a null key or text take no part;
    rows with equal keys count as one document.  Keys are integers.
    """
    checkpoint_dir(docs.sparkSession)
    least = words_least - SHINGLE + 1
    stretches = _stretches(_joined(_pieces(docs, key, text, least, similarity))).checkpoint()
    contents = _contents(docs, key, text, stretches).dropDuplicates(["doc", "from", "to"])

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for other, doc, a_from, b_from, a, b in zip(*(c.to_pylist() for c in batch.columns[:4]), batch.column(4), batch.column(5)):
                for found in matches(a.values.to_numpy(), b.values.to_numpy(), similarity, least):
                    out.append((doc, b_from + found[2], found[3] - found[2] + SHINGLE - 1,
                                other, a_from + found[0], found[1] - found[0] + SHINGLE - 1, found[4]))
            columns = list(zip(*out)) or [[]] * 7
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.float64() if i == 6 else pa.int64()) for i, c in enumerate(columns)],
                                             ["doc_id", "start", "words", "other_id", "other_start", "other_words", "similarity"])

    def side(name: str) -> DataFrame:
        return contents.select(F.col("doc").alias(name), F.col("from").alias(f"{name}_from"), F.col("to").alias(f"{name}_to"),
                               F.col("shingles").alias(f"{name}_shingles"))

    return (stretches.join(side("b"), ["b", "b_from", "b_to"]).join(side("a"), ["a", "a_from", "a_to"])
            .select("a", "b", "a_from", "b_from", "a_shingles", "b_shingles")
            .mapInArrow(verify, """doc_id long, start long, words long, other_id long, other_start long, other_words long,
                                   similarity double""").distinct())

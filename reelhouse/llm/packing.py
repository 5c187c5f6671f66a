"""Tokenise documents and pack them into training sequences of fixed length.

Documents longer than a sequence are cut into pieces of full length, the
first piece taking the remainder, so that all loose lengths lie at the start.
Pieces are then packed best-fit in rounds over sorted lengths.  Spark sorts
and ranks the pieces by length and counts them.  Pieces of one length are
interchangeable, as are sequences with one gap, so the rounds work on runs of
ranks: in the round of a length, its pieces are matched with the smallest gap
that holds them; if more pieces than gaps want it, the lower ranks win and
the rest try the next gap, or open new sequences; then the gaps are updated.
There are at most as many lengths as tokens in a sequence, so the list of
matched runs stays small however many documents there are, and is broadcast
to place every piece.
"""

from __future__ import annotations

import os
import zlib
from bisect import bisect_left, insort

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

from reelhouse.llm.arrow import bound_batches, free_name, ranges, slices, sums, utf8, whole_row
from reelhouse.operators.keys import with_sequence_key
from reelhouse.session import checkpoint_dir

SLICE_BYTES = 1 << 22
KNOWN_WORDS = 300_000  # tokenised words a worker remembers; it starts over beyond that
_SPACE = r"[\s\x0b\x1c-\x1f\x{85}\pZ]"
#: White space in which a token may reach across a space: such texts are tokenised whole.
_JOINED = f"{_SPACE} (?:{_SPACE}|$)"

_tokenizers: dict[str, "WordTokenizer"] = {}


class WordTokenizer:
    """Token ids of many texts from a byte-level BPE whose words begin with their space.

    Such a tokenizer never joins characters across the start of a word, so a
    text is split at its spaces and every different word is tokenised once.
    Names of special tokens in a text are ordinary text.
    """

    def __init__(self, path: str) -> None:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark has a task on every core already
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True
        self.known: dict[str, bytes] = {}

    @classmethod
    def of(cls, path: str) -> "WordTokenizer":
        """One tokenizer per worker process and file."""
        if path not in _tokenizers:
            _tokenizers[path] = cls(path)
        return _tokenizers[path]

    def _encode(self, texts: list[str]) -> list[bytes]:
        return [np.array(e.ids, np.uint32).tobytes() for at in range(0, len(texts), 10_000)
                for e in self.tokenizer.encode_batch_fast(texts[at:at + 10_000], add_special_tokens=False)]

    def _ids(self, words: list[str], counts: np.ndarray) -> list[bytes]:
        """Token ids of each word; those that occur more than once are remembered."""
        if len(self.known) > KNOWN_WORDS:
            self.known.clear()
        ids = [self.known.get(w) for w in words]
        new = [i for i, found in enumerate(ids) if found is None]
        for i, made in zip(new, self._encode([words[i] for i in new])):
            ids[i] = made
            if counts[i] > 1:
                self.known[words[i]] = made
        return ids

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all texts (none null), end to end, and where each text starts."""
        whole = pc.match_substring_regex(texts, _JOINED)
        split = pc.split_pattern(pc.if_else(whole, "", texts), " ")
        places, coded = split.offsets.to_numpy().astype(np.int64), pc.dictionary_encode(split.flatten())
        places -= places[0]
        code = coded.indices.to_numpy().astype(np.int64)
        words = self._ids([" " + w for w in coded.dictionary.to_pylist()], np.bincount(code, minlength=len(coded.dictionary)))
        heads = pc.if_else(whole, texts, split.flatten().take(pa.array(places[:-1]))).to_pylist()
        code[places[:-1]] = len(words) + np.arange(len(heads))
        words += self._encode(heads)
        sizes = np.fromiter(map(len, words), np.int64, len(words)) // 4
        ids, begins = np.frombuffer(b"".join(words), np.uint32), np.cumsum(sizes) - sizes
        lengths = sizes[code]
        return ids[ranges(begins[code], lengths)], np.concatenate([[0], np.cumsum(sums(lengths, places))])


def token_pieces(docs: DataFrame, text: str, tokenizer: str, capacity: int = 1024, end_id: int = 2,
                 keep: list[str] | None = None) -> DataFrame:
    """Tokenise ``text``, close it with ``end_id`` and cut it: one row per piece.

    Adds ``piece`` (from 0), ``start`` (ids of the document before it),
    ``length`` and ``ids_crc32`` (of the ids as little-endian unsigned 32-bit
    numbers).  Null texts count as empty and give one piece of one id.
    ``tokenizer`` is the path of a tokenizer file that every worker can read.
    """
    bound_batches(docs.sparkSession)
    names = ("piece", "start", "length", "ids_crc32")
    kept = [f for f in docs.schema if f.name in (docs.columns if keep is None else keep) and f.name.lower() not in names]
    schema = T.StructType(kept + list(T.StructType.fromDDL("piece int, start long, length long, ids_crc32 long")))
    end = np.array([end_id], np.uint32).tobytes()

    def cut(batches):
        encoder = WordTokenizer.of(tokenizer)
        for batch in batches:
            texts = pc.fill_null(batch.column(len(kept)), "")
            _, starts = utf8(texts)
            for a, b in slices(starts, SLICE_BYTES):
                ids, at = encoder.encode(texts[a:b])
                size = np.diff(at) + 1
                pieces = -(-size // capacity)
                row = np.repeat(np.arange(b - a), pieces)
                piece = ranges(np.zeros(b - a, np.int64), pieces)
                first = size - (pieces - 1) * capacity
                start = np.where(piece > 0, first[row] + (piece - 1) * capacity, 0)
                length = np.where(piece > 0, capacity, first[row])
                raw = memoryview(ids).cast("B")
                checks = []
                for begin, stop, last in zip(at[row] + start, at[row] + start + length, piece + 1 == pieces[row]):
                    check = zlib.crc32(raw[4 * begin:4 * (stop - int(last))])
                    checks.append(zlib.crc32(end, check) if last else check)
                columns = [batch.column(i).take(pa.array(a + row)) for i in range(len(kept))]
                made = [piece, start, length, np.array(checks, np.int64)]
                yield pa.RecordBatch.from_arrays(
                    columns + [pa.array(x, to_arrow_type(f.dataType)) for x, f in zip(made, schema[len(kept):])],
                    schema.names)

    read = docs.select(*[F.col(f"`{f.name}`") for f in kept], F.col(text).alias(free_name(docs, "read")))
    return read.mapInArrow(cut, schema)


def best_fit_runs(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int]]:
    """Match runs of equal pieces with runs of equal gaps, longest pieces first.

    ``counts`` has the number of pieces per length.  Returns runs (length,
    first rank, pieces, first sequence, offset): the piece of that length with
    the r-th rank of the run goes to the r-th sequence of the run.
    """
    runs, sizes, opened = [], [], 0
    gaps: dict[int, list[tuple[int, int]]] = {}

    def leave(gap: int, first: int, number: int) -> None:
        if gap not in gaps:
            gaps[gap] = []
            insort(sizes, gap)
        gaps[gap].append((first, number))

    for length in sorted(counts, reverse=True):
        rank, left = 0, counts[length]
        while left:
            at = bisect_left(sizes, length)
            if at == len(sizes):
                number = -(-left // (capacity // length))
                leave(capacity, opened, number)
                opened += number
                continue
            gap = sizes[at]
            first, number = gaps[gap].pop()
            taken = min(number, left)
            if taken < number:
                gaps[gap].append((first + taken, number - taken))
            elif not gaps[gap]:
                del gaps[gap], sizes[at]
            runs.append((length, rank, taken, first, capacity - gap))
            if gap > length:
                leave(gap - length, first, taken)
            rank, left = rank + taken, left - taken
    return runs


def pack_best_fit(pieces: DataFrame, length: str = "length", capacity: int = 1024) -> DataFrame:
    """Add ``sequence_id`` and ``offset``: where each piece goes, without gaps from offset 0.

    Lengths lie between 1 and ``capacity``; others, and nulls, are an error
    of the caller and get no sequence.  Sequence numbers count from 0.
    Columns of the new names in ``pieces`` are replaced.
    """
    spark = pieces.sparkSession
    fits = F.col("size").between(1, capacity)
    checkpoint_dir(spark)
    pieces = pieces.drop("sequence_id", "offset")
    ranked = with_sequence_key(pieces.select(whole_row(pieces).alias("row"), F.col(length).alias("size"))
                               .checkpoint(), "rank", ["size"])  # ranking reads them twice
    counts = {r[0]: r[1] for r in ranked.where(fits).groupBy("size").count().sort("size").collect()}
    before, first = ranked.where(~F.coalesce(fits, F.lit(False))).count(), {}
    outside = ranked.where(F.col("size") > capacity).count() if before else 0
    before -= outside
    for size, number in counts.items():
        first[size], before = before + 1, before + number
    runs = [(size, first[size] + rank, first[size] + rank + number - 1, sequence, offset)
            for size, rank, number, sequence, offset in best_fit_runs(counts, capacity)]
    table = spark.createDataFrame(runs, "run_size long, begin long, end long, first long, offset long")
    at = (F.col("size") == F.col("run_size")) & F.col("rank").between(F.col("begin"), F.col("end"))
    return (ranked.join(F.broadcast(table), at, "left")
            .select("row.*", "offset", (F.col("first") + F.col("rank") - F.col("begin")).alias("sequence_id")))

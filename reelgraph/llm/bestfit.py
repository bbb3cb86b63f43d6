"""Training sequences that hold whole documents, in as few sequences as possible.

Only documents longer than a sequence are cut.  What counts for packing is a piece's
length alone, so the whole corpus is one table of how many pieces have which length,
never longer than a sequence, whatever the corpus holds.  From it :func:`plan_sequences`
works out all sequences at once:

* A set of up to three pieces is fixed for good if it dominates every other set that
  holds its longest piece: wherever another set stands in a packing, the two can be
  exchanged without needing a further sequence.  Pairs that fill a sequence exactly
  are such sets, so in a large corpus most long pieces go this way.
* Each remaining piece, longest first, goes where it leaves the least room.

Pieces then find their place by their number among those of equal length.

Edge cases: a null or empty text is a document holding only the closing token.
Repeated rows and repeated or null ids are packed as separate documents.  Texts of any
length are tokenised whole.  An empty table gives no pieces.  Other columns of the
documents, whatever their names, are not read.
"""

from __future__ import annotations

import os
from array import array
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tiktoken import Encoding
from tokenizers import Tokenizer

from ..settings import stored

#: How byte-level tokenizers split a text before they merge bytes to tokens.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


def letter_bytes() -> dict[str, int]:
    """The byte behind each letter of a byte-level vocabulary: visible characters stand
    for themselves, the other bytes, in order, for those from 256 on."""
    visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(hidden)}


class ByteTokenizer:
    """Token ids (little-endian unsigned 32-bit) of whole texts by a byte-level tokenizer.

    The file's vocabulary numbers tokens in the order of their merges, which is all that
    the faster of the two libraries needs.  Texts that it can't split, such as a million
    blanks in a row, go through the file's own steps.
    """

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        special = {t.content: i for i, t in self.tokenizer.get_added_tokens_decoder().items()}
        letters = letter_bytes()
        ranks = {bytes(map(letters.__getitem__, token)): i
                 for token, i in self.tokenizer.get_vocab(with_added_tokens=False).items()
                 if token not in special}
        self.fast = Encoding("bytes", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special)

    def ids(self, text: str) -> bytes:
        try:
            ids = self.fast.encode(text, allowed_special="all")
        except ValueError:
            ids = self.tokenizer.encode(text, add_special_tokens=False).ids
        return array("I", ids).tobytes()


@cache
def tokenizer(path: str) -> ByteTokenizer:
    """One tokenizer for all tasks that a worker process runs."""
    return ByteTokenizer(path)


PIECES = pa.schema([("doc_id", pa.int64()), ("piece", pa.int32()), ("start", pa.int64()),
                    ("length", pa.int64()), ("ids", pa.binary()), ("task", pa.int64()),
                    ("ordinal", pa.int64())])
BATCH_BYTES = 1 << 21


def _piece_batch(rows: list[tuple]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array(c, f.type) for c, f in zip(zip(*rows), PIECES)], schema=PIECES)


def cut_documents(docs: DataFrame, tokenizer_path: str, capacity: int = 2048,
                  end_id: int = 0) -> DataFrame:
    """One row per piece of ``docs(doc_id, text)``, with its token ids.

    Only the first piece of a document may be shorter than ``capacity``.  task and
    ordinal tell the pieces of one length apart: the task that cut a piece and how many
    of that length it had cut before.
    """
    end = np.array([end_id], "<u4").tobytes()

    def rows(batches):
        encode, task, made = tokenizer(tokenizer_path).ids, TaskContext.get().partitionId(), Counter()
        out, size = [], 0
        for batch in batches:
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = encode(text.as_py() or "") + end
                n = len(ids) // 4
                cuts = [0, *range(n % capacity or capacity, n + 1, capacity)]
                for piece, (start, stop) in enumerate(zip(cuts, cuts[1:])):
                    length = stop - start
                    out.append((doc, piece, start, length, ids[4 * start:4 * stop], task,
                                made[length]))
                    made[length] += 1
                size += len(ids)
                if size > BATCH_BYTES:
                    yield _piece_batch(out)
                    out, size = [], 0
        if out:
            yield _piece_batch(out)

    return docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string")).mapInArrow(
        rows, "doc_id bigint, piece int, start bigint, length bigint, ids binary, task bigint, "
        "ordinal bigint")


class Lengths:
    """How many pieces of each length are left."""

    def __init__(self, counts: dict[int, int]):
        self.counts = Counter({n: c for n, c in counts.items() if c})
        self.present = sorted(self.counts)

    def take(self, length: int, count: int) -> None:
        self.counts[length] -= count
        if not self.counts[length]:
            del self.counts[length], self.present[bisect_left(self.present, length)]

    def give(self, length: int) -> None:
        if not self.counts[length]:
            self.present.insert(bisect_left(self.present, length), length)
        self.counts[length] += 1

    def shortest(self, n: int) -> list[int]:
        found: list[int] = []
        for length in self.present[:n]:
            found += [length] * min(self.counts[length], n - len(found))
        return found

    def fullest_pair(self, room: int) -> tuple[int, int]:
        """The two pieces (longer, shorter) that fill ``room`` best."""
        best, hi = (0, 0), len(self.present) - 1
        for lo, b in enumerate(self.present):
            while hi >= lo and self.present[hi] + b > room:
                hi -= 1
            at = hi - (hi == lo and self.counts[b] < 2)
            if at < lo:
                break
            best = max(best, (self.present[at], b), key=lambda pair: (sum(pair), pair))
        return best


def dominating_set(longest: int, rest: Lengths, capacity: int) -> tuple[int, ...] | None:
    """The pieces with which ``longest`` shares a sequence in some best packing, if up to
    two others of ``rest`` provably dominate all alternatives."""
    room = capacity - longest
    fitting = bisect_right(rest.present, room)
    if not fitting:
        return (longest,)
    partner, short = rest.present[fitting - 1], rest.shortest(3)
    if partner == room or len(short) < 2 or sum(short[:2]) > room:
        return longest, partner
    if len(short) == 3 and sum(short) <= room:
        return None
    a, b = rest.fullest_pair(room)
    if a + b <= partner:
        return longest, partner
    between = sum(rest.counts[n] for n in rest.present if b < n < a)
    return (longest, a, b) if a == partner and between <= 1 else None


class Plan:
    """Runs of sequences, each saying where consecutive pieces of one length go."""

    def __init__(self):
        self.runs: list[tuple[int, int, int, int, int]] = []
        self.placed: Counter = Counter()
        self.sequences = 0

    def open(self, count: int) -> int:
        self.sequences += count
        return self.sequences - count

    def place(self, length: int, count: int, sequence: int, offset: int) -> None:
        first = self.placed[length]
        self.placed[length] += count
        self.runs.append((length, first, first + count, sequence, offset))


def fix_dominating_sets(left: Lengths, capacity: int, plan: Plan) -> None:
    """Move pieces from ``left`` to ``plan`` as long as some set dominates."""
    shrunk = True
    while shrunk:
        shrunk = False
        for longest in reversed(list(left.present)):
            while left.counts[longest]:
                left.take(longest, 1)
                chosen = dominating_set(longest, left, capacity)
                left.give(longest)
                if chosen is None:
                    break
                # The reasons hold for every further copy of the same set.
                needed = Counter(chosen)
                count = min(left.counts[n] // c for n, c in needed.items())
                sequence, offset = plan.open(count), 0
                for length in chosen:
                    plan.place(length, count, sequence, offset)
                    left.take(length, count)
                    offset += length
                shrunk = True


def best_fit(left: Lengths, capacity: int, plan: Plan) -> None:
    """Place what is ``left``, longest first, where the least room remains."""
    rooms: list[int] = []
    open_at: defaultdict[int, list[tuple[int, int]]] = defaultdict(list)

    def keep(room: int, sequence: int, count: int) -> None:
        if room and count:
            if not open_at[room]:
                rooms.insert(bisect_left(rooms, room), room)
            open_at[room].append((sequence, count))

    for length in reversed(left.present):
        n = left.counts[length]
        while n:
            at = bisect_left(rooms, length)
            if at < len(rooms):
                room = rooms[at]
                sequence, count = open_at[room].pop()
                if not open_at[room]:
                    del rooms[at]
            else:
                room, count = capacity, -(-n // (capacity // length))
                sequence = plan.open(count)
            # A sequence takes as many as it can: after each one it has the least room.
            each = room // length
            full = min(count, n // each)
            groups = [(full, each)] + ([(1, n % each)] if full < count and n % each else [])
            for sequences, pieces in groups:
                for i in range(pieces if sequences else 0):
                    plan.place(length, sequences, sequence, capacity - room + i * length)
                keep(room - pieces * length, sequence, sequences)
                sequence, count, n = sequence + sequences, count - sequences, n - sequences * pieces
            keep(room, sequence, count)


def plan_sequences(counts: dict[int, int], capacity: int) -> Plan:
    """Where to put ``counts[length]`` pieces of each length."""
    plan, left = Plan(), Lengths(counts)
    fix_dominating_sets(left, capacity, plan)
    best_fit(left, capacity, plan)
    return plan


def place_pieces(pieces: DataFrame, capacity: int = 2048) -> DataFrame:
    """Replace task and ordinal of ``pieces`` by sequence_id and offset.

    Pieces are stored once and not sorted.  They are joined to a table with a row per
    task and length, which says where each task's pieces go.
    """
    spark = pieces.sparkSession
    pieces = stored(pieces, "pieces")
    per_task = stored(pieces.groupBy("length", "task").agg(F.count(F.lit(1)).alias("_n")),
                      "piece_counts")
    counts = {r["length"]: r["n"] for r in
              per_task.groupBy("length").agg(F.sum("_n").alias("n")).collect()}
    runs = spark.createDataFrame(
        plan_sequences(counts, capacity).runs,
        "length bigint, first bigint, last bigint, sequence bigint, offset bigint")
    before = Window.partitionBy("length").orderBy("task").rowsBetween(
        Window.unboundedPreceding, -1)
    first = per_task.withColumn("_first", F.coalesce(F.sum("_n").over(before), F.lit(0)))
    places = stored(
        first.join(runs, "length")
        .where((F.col("first") < F.col("_first") + F.col("_n")) & (F.col("last") > F.col("_first")))
        .groupBy("length", "task", "_first")
        .agg(F.collect_list(F.struct("first", "last", "sequence", "offset")).alias("_runs")),
        "piece_places")
    number = F.col("_first") + F.col("ordinal")
    run = F.filter("_runs", lambda r: (r["first"] <= number) & (number < r["last"]))[0]
    kept = [c for c in pieces.columns if c not in ("task", "ordinal")]
    return (pieces.join(places, ["length", "task"]).select(*kept, number.alias("_number"),
                                                           run.alias("_run"))
            .select(*kept, (F.col("_run.sequence") + F.col("_number") - F.col("_run.first"))
                    .alias("sequence_id"), F.col("_run.offset").alias("offset")))


def default_tokenizer() -> str:
    """byte_bpe_50k.json in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def pack(docs: DataFrame, tokenizer_path: str | None = None, capacity: int = 2048) -> DataFrame:
    """All pieces of ``docs`` with their token ids and places in the sequences."""
    return place_pieces(cut_documents(docs, tokenizer_path or default_tokenizer(), capacity),
                        capacity)

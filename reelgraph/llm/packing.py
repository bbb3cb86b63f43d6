"""Training sequences that never cross documents and need no padding.

A document's tokens are cut into pieces whose lengths are powers of two: as many
of the longest length as fit, then one piece for each binary digit of the rest.
Each piece is a training sequence of its own.  Sequences are numbered by length,
so each length is one consecutive range (a bucket) from which batches of equally
long sequences are drawn.

Edge cases: a null or empty text is a document holding only the closing token.
Repeated rows and repeated or null ids are packed as separate documents.  Text
of any length is tokenised whole.  An empty table gives no pieces.
"""

from __future__ import annotations

import json
import os
from array import array
from collections import Counter
from collections.abc import Iterator
from functools import cache, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tiktoken import Encoding
from tokenizers import Tokenizer

from ..settings import stored
from .bestfit import letter_bytes

#: So many bytes of text are tokenised together (or one text, if longer).
TEXT_BYTES = 1 << 23
#: So many different words are merged at once.
WORDS = 1 << 15
#: Steps that only lower-case ASCII and replace white space.
LOWER_CASING = {"NFC", "Replace", "Lowercase"}
#: Stands behind each word where words are tokenised together.
BETWEEN = "\0"


def fast_merges(tokenizer: Tokenizer) -> Encoding | None:
    """The merges of ``tokenizer`` for the faster of the two libraries.

    That library knows no ends of words, so each part of a text has a blank behind it that
    stands for its end.  It merges in the order of token ids: None if the tokenizer
    doesn't, or if it is of another kind.
    """
    model = json.loads(tokenizer.to_str())["model"]
    end = model.get("end_of_word_suffix")
    if model["type"] != "BPE" or not end or model["continuing_subword_prefix"]:
        return None
    vocabulary, letters = model["vocab"], letter_bytes()
    single = [vocabulary.get(letter + e) for letter in letters for e in ("", end)]
    order = [vocabulary["".join(pair)] for pair in model["merges"]]
    if None in single or order != sorted(set(order)) or max(single) > min(order, default=1 << 32):
        return None
    ranks = {}
    for token in (*(letter + e for letter in letters for e in ("", end)),
                  *map("".join, model["merges"])):
        body = token.removesuffix(end)
        ranks[bytes(map(letters.__getitem__, body)) + b" " * (body != token)] = vocabulary[token]
    return Encoding("words", pat_str="[^ ]+ ", mergeable_ranks=ranks, special_tokens={})


class WordTokenizer:
    """Token ids (little-endian unsigned 32-bit) of whole texts.

    The tokenizers meant here drop white space and never join what it separates, so
    a text's ids are those of its words in turn.  Each different word of many texts is
    tokenised once.
    """

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        config = json.loads(self.tokenizer.to_str())
        steps = {n["type"] for n in config["normalizer"]["normalizers"]}
        split, *marks = config["pre_tokenizer"]["pretokenizers"]
        plain = steps == LOWER_CASING and [m["type"] for m in marks] == ["ByteLevel"]
        self.merges = fast_merges(self.tokenizer) if plain else None
        if self.merges:
            self.normalize = self.tokenizer.normalizer.normalize_str
            self.find_parts = regex.compile(split["pattern"]["Regex"]).findall
            self.split = self.tokenizer.pre_tokenizer[0].pre_tokenize_str
            self.between = self.merges.encode_ordinary(BETWEEN + " ")[0]

    def _encode(self, text: str) -> bytes:
        return array("I", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()

    def _parts(self, text: str) -> list[str]:
        """The parts of a normal text within which tokens are merged."""
        own = lambda t: [part for part, _ in self.split(t)]
        # The two libraries may know different versions of Unicode.
        kinds = " ".join(f"a{c}!{c}" for c in set(text))
        return self.find_parts(text) if self.find_parts(kinds) == own(kinds) else own(text)

    def _words(self, words: pa.Array) -> pa.Array:
        """The ids of each of ``words``."""
        if not self.merges:
            return pa.array(map(self._encode, words.to_pylist()), pa.large_binary())
        text = f" {BETWEEN} ".join([*words.to_pylist(), ""])
        parts = self._parts(text.lower() if text.isascii() else self.normalize(text))
        ids = np.array(self.merges.encode_ordinary(" ".join([*parts, ""])), "<u4")
        ends = np.flatnonzero(ids == self.between)
        offsets = 4 * np.append(0, ends - np.arange(len(ends)))
        return pa.Array.from_buffers(pa.large_binary(), len(words), [
            None, pa.py_buffer(offsets.astype("<i8")), pa.py_buffer(ids[ids != self.between])])

    def _texts(self, texts: pa.Array) -> Iterator[bytes]:
        whole = reduce(pc.or_, (pc.match_substring(texts, s) for s in (BETWEEN, *self.special)))
        split = pc.ascii_split_whitespace(pc.if_else(whole, "", texts))
        words = split.flatten().dictionary_encode()
        # ASCII words need no thorough normalising.
        ascii_ = pc.string_is_ascii(words.dictionary)
        groups = [ascii_, pc.invert(ascii_)]
        ids = pa.concat_arrays([self._words(different.slice(i, WORDS))
                                for different in map(words.dictionary.filter, groups)
                                for i in range(0, len(different) or 1, WORDS)])
        place = np.argsort(np.concatenate([np.flatnonzero(g) for g in groups]))
        ids = ids.take(pa.array(place[words.indices]))
        ends = np.frombuffer(ids.buffers()[1], "<i8")[split.offsets]
        data = memoryview(ids.buffers()[2] or b"")
        for i, (start, end) in enumerate(zip(ends, ends[1:])):
            yield self._encode(texts[i].as_py()) if whole[i].as_py() else bytes(data[start:end])

    def ids(self, texts: pa.Array) -> Iterator[bytes]:
        """The ids of each text; a null has none."""
        texts = texts.fill_null("")
        group = np.cumsum(pc.binary_length(texts), dtype="i8") // TEXT_BYTES
        cuts = [0, *(np.flatnonzero(np.diff(group)) + 1).tolist(), len(texts)]
        for start, stop in zip(cuts, cuts[1:]):
            yield from self._texts(texts.slice(start, stop - start))


@cache
def word_tokenizer(path: str) -> WordTokenizer:
    """One tokenizer for all tasks that a worker process runs."""
    return WordTokenizer(path)


def piece_lengths(n: int, longest: int) -> list[int]:
    """``n`` as a sum of powers of two up to ``longest``, longest first."""
    whole, rest = divmod(n, longest)
    return [longest] * whole + [1 << b for b in range(rest.bit_length() - 1, -1, -1)
                                if rest >> b & 1]


PIECES = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("length", pa.int64()),
                    ("ids", pa.binary()), ("doc_tokens", pa.int64()), ("task", pa.int64()),
                    ("ordinal", pa.int64())])
BATCH_BYTES = 1 << 21


def cut_documents(docs: DataFrame, tokenizer_path: str, longest: int = 2048,
                  end_id: int = 1) -> DataFrame:
    """One row per piece of ``docs(doc_id, text)``.

    doc_id, start (tokens of the document before it), length, ids (little-endian
    unsigned 32-bit, packed) and doc_tokens (with the closing ``end_id``).  task
    and ordinal tell the pieces of one length apart: the task that cut a piece
    and how many of that length it had cut before.
    """
    if longest < 1 or longest & (longest - 1):
        raise ValueError("the longest piece must be a power of two")
    end = np.array([end_id], "<u4").tobytes()

    def rows(batches):
        encode, made = word_tokenizer(tokenizer_path).ids, Counter()
        task = TaskContext.get().partitionId()
        for batch in batches:
            out, size = [], 0
            for doc, ids in zip(batch.column(0).to_pylist(), encode(batch.column(1))):
                ids += end
                total, start = len(ids) // 4, 0
                for length in piece_lengths(total, longest):
                    out.append((doc, start, length, ids[4 * start:4 * (start + length)], total,
                                task, made[length]))
                    made[length] += 1
                    start += length
                size += len(ids)
                if size > BATCH_BYTES:
                    yield _piece_batch(out)
                    out, size = [], 0
            if out:
                yield _piece_batch(out)

    return docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string")).mapInArrow(
        rows, "doc_id bigint, start bigint, length bigint, ids binary, doc_tokens bigint, "
        "task bigint, ordinal bigint")


def _piece_batch(rows: list[tuple]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array(c, f.type) for c, f in zip(zip(*rows), PIECES)], schema=PIECES)


def number_sequences(pieces: DataFrame) -> DataFrame:
    """Replace task and ordinal by sequence_id (from 0, by length) and offset (0).

    The pieces are stored once; then a table with a row per task and length says
    where each task's pieces begin, so no piece is moved or sorted.
    """
    pieces = stored(pieces, "pieces")
    counts = stored(pieces.groupBy("length", "task").agg(F.count(F.lit(1)).alias("_n")),
                    "piece_counts")
    before = lambda w: F.coalesce(F.sum("_n").over(
        w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    shorter = counts.groupBy("length").agg(F.sum("_n").alias("_n")).select(
        "length", before(Window.orderBy("length")).alias("_shorter"))
    first = stored(counts.join(shorter, "length").select("length", "task", (
        F.col("_shorter") + before(Window.partitionBy("length").orderBy("task"))).alias("_first")),
        "piece_places")
    kept = [c for c in pieces.columns if c not in ("task", "ordinal")]
    return pieces.join(first, ["length", "task"]).select(
        *kept, (F.col("_first") + F.col("ordinal")).alias("sequence_id"),
        F.lit(0).cast("bigint").alias("offset"))


def default_tokenizer() -> str:
    """word_bpe_49k.json in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def pack(docs: DataFrame, tokenizer_path: str | None = None, longest: int = 2048) -> DataFrame:
    """Training sequences of ``docs`` with their token ids."""
    return number_sequences(cut_documents(docs, tokenizer_path or default_tokenizer(), longest))

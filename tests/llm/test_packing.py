"""Pieces put together again are each document's tokens."""

import collections

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from reelgraph.llm import packing

from .odd_rows import TEXTS, documents, empty


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(packing.default_tokenizer())


def test_round_trip(spark, tokenizer):
    texts = [t for t in TEXTS] + ["<|endoftext|> Ünï'll Ö  x y don't ΑΣ Σ"]
    rows = packing.pack(documents(spark, texts), longest=64).collect()
    pieces = collections.defaultdict(list)
    for r in rows:
        assert r.offset == 0 and r.length & (r.length - 1) == 0 and r.length <= 64
        assert len(r.ids) == 4 * r.length
        pieces[r.doc_id].append(r)
    for i, text in enumerate(texts):
        got = sorted(pieces[i], key=lambda r: r.start)
        ids = np.frombuffer(b"".join(r.ids for r in got), "<u4").tolist()
        want = tokenizer.encode(text or "", add_special_tokens=False).ids + [1]
        assert ids == want and {r.doc_tokens for r in got} == {len(want)}
        assert [r.start for r in got] == np.cumsum([0] + [r.length for r in got])[:-1].tolist()
    numbers = sorted((r.sequence_id, r.length) for r in rows)
    assert [n for n, _ in numbers] == list(range(len(rows)))
    assert [n for _, n in numbers] == sorted(n for _, n in numbers)


#: Made up for the test: rare white space, controls, marks that only small letters join,
#: letters of recent Unicode versions, special tokens and words without end.
ODD_TEXTS = [
    None, "", " ", "a\vb\fc\x1cd\x85e\xa0f\u2028g\u200bh", "J\u030c j\u030c T\u0308 \u0130I\u0307",
    "\u1c89 \ua7cb\ua7dc \U00010d50 \U0001e5d0", "nul\0byte \0", "x<|endoftext|>y Don'T'S 'sun",
    "aaaa" * 5000 + " " + "\u4e2d\u6587\u3002" * 3000,
    "\u0301 \u0301a 12\u00bd\u0663 _!?_ \U0001f600\ufe0f"]


@pytest.mark.parametrize("size", [1, 50, 1 << 25])
def test_ids_equal_the_tokenizers_own(tokenizer, monkeypatch, size):
    monkeypatch.setattr(packing, "TEXT_BYTES", size)
    monkeypatch.setattr(packing, "WORDS", 1 + size // 2)
    texts = TEXTS + ODD_TEXTS + [" ".join(f"{chr(c)}a{chr(c)}" for c in range(first, first + 64))
                                 for first in range(64, 0x3000, 64)]
    got = packing.WordTokenizer(packing.default_tokenizer()).ids(pa.array(texts))
    for text, ids in zip(texts, got, strict=True):
        want = tokenizer.encode(text or "", add_special_tokens=False).ids
        assert np.frombuffer(ids, "<u4").tolist() == want, text


def test_every_token_is_merged_as_by_the_tokenizer(tokenizer):
    words = [w.removesuffix("</w>") for w in tokenizer.get_vocab(with_added_tokens=False)]
    texts = [a + b for a, b in zip(words, words[1:]) if (a + b).isascii()]
    got = packing.WordTokenizer(packing.default_tokenizer()).ids(pa.array(texts))
    want = tokenizer.encode_batch(texts, add_special_tokens=False)
    assert [np.frombuffer(i, "<u4").tolist() for i in got] == [w.ids for w in want]


def test_a_word_of_many_texts_is_tokenised_once(monkeypatch):
    words = packing.WordTokenizer(packing.default_tokenizer())
    seen, merges = [], words.merges

    class Merges:
        def encode_ordinary(self, text):
            seen.extend(text.split())
            return merges.encode_ordinary(text)

    monkeypatch.setattr(words, "merges", Merges())
    assert len(set(words.ids(pa.array(["one two", "two  one", "one\ttwo"])))) == 2
    assert seen.count("one") == seen.count("two") == 1


def test_other_kinds_of_tokenizers(tokenizer, monkeypatch):
    monkeypatch.setattr(packing, "fast_merges", lambda _: None)
    words = packing.WordTokenizer(packing.default_tokenizer())
    texts = ["One, two.", None, "two \u00e9t\u00e9"]
    assert [np.frombuffer(i, "<u4").tolist() for i in words.ids(pa.array(texts))] == [
        tokenizer.encode(t or "", add_special_tokens=False).ids for t in texts]


def test_odd_ids_and_nothing(spark):
    rows = packing.pack(documents(spark)).collect()
    assert len({r.sequence_id for r in rows}) == len(rows)
    assert any(r.doc_id is None for r in rows)
    assert packing.pack(empty(spark)).count() == 0


def test_lengths():
    assert packing.piece_lengths(13, 4) == [4, 4, 4, 1]
    with pytest.raises(ValueError):
        packing.cut_documents(None, "", longest=6)

"""Best-fit packing: exact token ids, valid sequences, and sets fixed without loss."""

from functools import cache

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from reelgraph.llm import bestfit

from .odd_rows import TEXTS, documents, empty


def fewest(pieces, capacity):
    """The fewest sequences for a few pieces, by trying all sets for the longest one."""
    @cache
    def count(rest):
        if not rest:
            return 0
        longest, others = rest[-1], rest[:-1]

        def fill(room, start, kept):
            yield kept
            for i in range(start, len(kept)):
                if kept[i] <= room:
                    yield from fill(room - kept[i], i, kept[:i] + kept[i + 1:])
        return 1 + min(count(r) for r in set(fill(capacity - longest, 0, others)))
    return count(tuple(sorted(pieces)))


def sequences(plan):
    """{sequence: [(offset, length)]}; checks that each piece is placed once."""
    out = {}
    for length, first, last, sequence, offset in plan.runs:
        for i in range(last - first):
            out.setdefault(sequence + i, []).append((offset, length))
    for length, n in plan.placed.items():
        ranges = sorted(r[1:3] for r in plan.runs if r[0] == length)
        assert ranges[0][0] == 0 and ranges[-1][1] == n
        assert all(a[1] == b[0] for a, b in zip(ranges, ranges[1:]))
    return out


def check_sequences(found, capacity):
    for parts in found.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        assert at <= capacity


@settings(max_examples=300, deadline=None)
@given(st.lists(st.integers(1, 20), max_size=9))
def test_fixed_sets_never_cost_a_sequence(pieces):
    left = bestfit.Lengths({n: pieces.count(n) for n in pieces})
    plan = bestfit.Plan()
    bestfit.fix_dominating_sets(left, 20, plan)
    rest = [n for n in left.present for _ in range(left.counts[n])]
    assert plan.sequences + fewest(rest, 20) == fewest(pieces, 20)


@settings(max_examples=200, deadline=None)
@given(st.dictionaries(st.integers(1, 50), st.integers(1, 30)))
def test_sequences_are_gapless_and_hold_all_pieces(counts):
    plan = bestfit.plan_sequences(counts, 50)
    assert dict(plan.placed) == counts
    found = sequences(plan)
    assert len(found) == plan.sequences
    check_sequences(found, 50)


def test_best_fit_goes_piece_by_piece():
    pieces = [13, 13, 11, 8, 8, 7, 7, 5, 5, 5, 3, 3, 2]
    plan = bestfit.Plan()
    bestfit.best_fit(bestfit.Lengths({n: pieces.count(n) for n in pieces}), 20, plan)
    rooms = []
    for n in pieces:
        fitting = [r for r in rooms if r >= n]
        if fitting:
            rooms.remove(min(fitting))
        rooms.append((min(fitting) if fitting else 20) - n)
    used = [20 - sum(n for _, n in parts) for parts in sequences(plan).values()]
    assert sorted(used) == sorted(rooms)


def test_large_corpora_leave_little_room():
    rng = np.random.default_rng(1)
    lengths, n = np.unique(np.minimum(rng.lognormal(6, 1, 1_000_000).astype(int) + 1, 2048),
                           return_counts=True)
    counts = dict(zip(lengths.tolist(), n.tolist()))
    plan = bestfit.plan_sequences(counts, 2048)
    tokens = sum(a * b for a, b in counts.items())
    assert plan.sequences * 2048 <= 1.001 * tokens
    assert len(plan.runs) < 100_000


def test_odd_documents_keep_every_token(spark):
    texts = [*TEXTS, "a  b\n\n c \t\x1f d　e\xa0 f\n", " <|endoftext|> x", "I'll 12ab\r\n ß́ ", " " * 1_000_000 + "x"]
    docs = documents(spark, texts)
    path = bestfit.default_tokenizer()
    tokenizer = Tokenizer.from_file(path)
    rows = bestfit.pack(docs, path, 512).collect()
    got, found = {}, {}
    for r in sorted(rows, key=lambda r: (r.doc_id, r.piece)):
        assert r.start == len(got.get(r.doc_id, b"")) // 4 and r.length == len(r.ids) // 4
        assert r.length == 512 or r.piece == 0
        got[r.doc_id] = got.get(r.doc_id, b"") + r.ids
        found.setdefault(r.sequence_id, []).append((r.offset, r.length))
    check_sequences(found, 512)
    for i, text in enumerate(texts):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [0]
        assert np.frombuffer(got[i], "<u4").tolist() == ids
    assert bestfit.pack(empty(spark), path).count() == 0

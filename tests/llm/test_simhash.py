"""Fingerprints and groups against a plain computation over all pairs."""

import random
import re

import xxhash

from reelgraph.llm import simhash

from .odd_rows import COPY, TEXTS, documents, empty


def plain_fingerprint(text, k=3):
    lower = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lower)
    if not words:
        return 0
    shingles = [" ".join(words[i:i + k]) for i in range(max(1, len(words) - k + 1))]
    h = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(x >> b & 1 for x in h) > len(h))


def test_fingerprints(spark):
    for r in simhash.fingerprints(documents(spark)).join(documents(spark), "doc_id").collect():
        if r.doc_id != 3:
            assert r.fp % 2**64 == plain_fingerprint(r.text)


def _groups(points, max_bits):
    """Smallest id reachable over links within ``max_bits``, by comparing all pairs."""
    label = {i: i for i, _ in points}
    changed = True
    while changed:
        changed = False
        for i, a in points:
            for j, b in points:
                if label[j] < label[i] and (a ^ b).bit_count() <= max_bits:
                    label[i], changed = label[j], True
    return label


def test_links_of_made_fingerprints(spark):
    rnd = random.Random(3)
    fps = [rnd.getrandbits(64) for _ in range(40)]
    for _ in range(260):
        fp = rnd.choice(fps)
        for bit in rnd.sample(range(64), rnd.randint(1, 5)):
            fp ^= 1 << bit
        fps.append(fp)
    points = list(enumerate(dict.fromkeys(fps)))
    df = spark.createDataFrame([(i, f - (1 << 64) if f >> 63 else f) for i, f in points],
                               "rep bigint, fp bigint")
    for bits in (1, 3, 6):
        want = {(i, j) for i, a in points for j, b in points
                if i < j and (a ^ b).bit_count() <= bits}
        got = {tuple(sorted((r.node_a, r.node_b)))
               for r in simhash.linked_pairs(df, bits).collect()}
        assert got == want


def test_groups_of_documents(spark):
    rnd = random.Random(8)
    words = COPY.split() * 8
    texts = list(TEXTS)
    for _ in range(30):
        changed = list(words)
        changed[rnd.randrange(len(words))] = "new"
        texts.append(" ".join(changed))
    rows = simhash.near_duplicates(documents(spark, texts)).collect()
    want = _groups([(i, plain_fingerprint(t)) for i, t in enumerate(texts)], 3)
    assert {r.doc_id: r.component_id for r in rows} == want
    assert len(set(want.values())) < len(texts) - 10


def test_odd_rows_and_nothing(spark):
    rows = simhash.near_duplicates(documents(spark)).collect()
    assert len(rows) == len(TEXTS) + 3
    assert simhash.near_duplicates(empty(spark)).count() == 0

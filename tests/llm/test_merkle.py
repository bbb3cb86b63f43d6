"""Hash trees against trees built level by level in plain Python."""

from hashlib import sha256
from itertools import groupby

from pyspark.sql import functions as F

from reelgraph.llm import merkle

from .odd_rows import documents


def h(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def tree(digests):
    """The root of ``digests`` and each one's siblings from its own level upwards."""
    proofs, at, level = [[] for _ in digests], list(range(len(digests))), digests
    while len(level) > 1:
        runs = [level[i:i + 16] for i in range(0, len(level), 16)]
        for proof, place in zip(proofs, at):
            run = runs[place // 16]
            proof.append(("".join(run[:place % 16]), "".join(run[place % 16 + 1:])))
        at, level = [a // 16 for a in at], [h(*run) for run in runs]
    return level[0], proofs


def expected(leaves):
    """{leaf number: (subroot, root, proof)} of ``leaves`` (group, order, digest)."""
    ranked = sorted(enumerate(leaves), key=lambda x: (
        x[1][0] is not None, (x[1][0] or "").encode(), x[1][1] is not None, x[1][1] or 0, x[1][2]))
    groups = [list(rows) for _, rows in groupby(ranked, key=lambda x: x[1][0])]
    built = [(rows, *tree([r[1][2] for r in rows])) for rows in groups]
    root, upper = tree([subroot for _, subroot, _ in built])
    return {row[0]: (subroot, root, proof + above)
            for (rows, subroot, proofs), above in zip(built, upper)
            for row, proof in zip(rows, proofs)}


def test_proofs_equal_a_tree_built_level_by_level(spark):
    sizes = {None: 17, "": 1, "b": 273, "ä": 16, "z": merkle.BLOCK + 17}
    sizes |= {f"s{i:02d}": 1 for i in range(20)}
    leaves = [(g, (7 * i) % n, h(str(g), str(i))) for g, n in sizes.items() for i in range(n)]
    rows = [(i, *leaf) for i, leaf in enumerate(leaves)]
    df = spark.createDataFrame(rows, "i int, source string, doc_id bigint, leaf string")
    got = merkle.prove(df, "source", "doc_id", "leaf").withColumn(
        "folded", merkle.fold(F.col("leaf"), F.col("proof"))).collect()
    want = expected(leaves)
    assert len(got) == len(leaves)
    for r in got:
        assert (r.subroot, r.root, [tuple(s) for s in r.proof]) == want[r.i]
        assert r.folded == r.root


def test_leaf_digest_tells_nulls_and_lengths_apart(spark):
    row = spark.createDataFrame([(12, None, "", "é")], "a int, b string, c string, d string")
    assert row.select(merkle.leaf_digest(*map(F.col, row.columns))).first()[0] == h(
        "2:12", "-", "0:", "2:é")


def test_odd_documents_and_changed_rows(spark):
    docs = documents(spark).withColumn("root", F.lit("old")).withColumn("place", F.lit(1))
    leaves = docs.withColumn("leaf", merkle.leaf_digest(
        *map(F.col, ["doc_id", "source", "text"])))
    got = merkle.prove(leaves, "source", "doc_id", "leaf")
    assert sorted(got.columns) == sorted([*leaves.columns, "subroot", "proof"])
    rows = got.select("*", merkle.fold(F.col("leaf"), F.col("proof")).alias("same"),
                      merkle.fold(F.sha2("leaf", 256), F.col("proof")).alias("changed")).collect()
    assert len(rows) == docs.count()
    assert len({r.root for r in rows}) == 1
    assert all(r.same == r.root != r.changed and r.place == 1 for r in rows)
    assert merkle.prove(leaves.where("1 = 0"), "source", "doc_id", "leaf").count() == 0


def test_audit_finds_changed_texts(spark):
    rows = [(1, "a", None, 3, "One"), (2, "a", "en", 3, None), (3, None, "en", None, "Three")]
    docs = spark.createDataFrame(
        rows, "doc_id bigint, source string, lang string, n_chars bigint, text string")
    leaf = lambda d, s, l, n, t: h(*[
        "-" if v is None else f"{len(str(v))}:{v}" for v in (d, s, l, n, t)])
    one, two, three = (leaf(*r) for r in rows)
    root = h(three, h(one, two))
    got = {r.doc_id: r for r in merkle.audit(docs.withColumn("received", F.lower("text"))).collect()}
    assert {i: r.verified for i, r in got.items()} == {1: False, 2: True, 3: False}
    assert got[1].leaf == one and got[1].subroot == h(one, two) and got[3].subroot == three
    assert got[1].folded_root == h(three, h(leaf(1, "a", None, 3, "one"), two))
    assert {r.root for r in got.values()} == {root}
    assert got[1].proof_sha256 == h(two, three) and got[3].proof_sha256 == h(h(one, two))

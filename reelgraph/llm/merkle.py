"""Hash trees over a stored dataset, with a proof for every row.

Rows are leaves.  Each group's leaves, in order, form a tree in which up to
``FANOUT`` consecutive nodes have one parent; the groups' roots form a last tree in
the same way.  A proof lists a leaf's siblings on every level up to the root, so one
row can be checked against the root alone (:func:`fold`).

Trees are swept in the order of node labels (time-forward processing): a node's
digest waits in a priority queue until its parent's turn, and a second sweep in
reversed order hands what proofs share from parents to children.  Within a block of
``BLOCK`` neighbouring leaves the queue is a heap.  What crosses blocks waits in
stored tables, which Spark sorts by label when it delivers them.  A sweep climbs
``LEVELS`` levels, so four sweeps are enough for 10^14 rows, and no task holds
more than a block.

Edge cases: null values count as ``-``, whatever the column, and a null group is a
group of its own, the first.  Null orders come first.  Rows equal in order stand by
digest; equal rows are leaves of their own.  Texts of any length are hashed whole by
Spark and never leave their first task.  An empty table gives no rows.  Other columns
are kept; those named subroot, root or proof are replaced.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256
from heapq import heappop, heappush

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..operators.ranking import rank_all
from ..settings import stored

FANOUT, LEVELS = 16, 3
BLOCK = FANOUT ** LEVELS
PROOF = "array<struct<before:string,after:string>>"


def leaf_digest(*values: Column) -> Column:
    """SHA-256 of the values, each written with its length in bytes, or ``-`` if null."""
    texts = [v.cast("string") for v in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t),
                                        F.lit("-")) for t in texts]), 256)


def fold(leaf: Column, proof: Column) -> Column:
    """The root that ``leaf`` leads to with its ``proof``."""
    return F.aggregate(proof, leaf, lambda digest, s: F.sha2(
        F.concat(s["before"], digest, s["after"]), 256))


def _levels(n: int) -> int:
    """How many levels a sweep climbs over the ``n`` nodes of a tree."""
    climbed = 0
    while n > 1 and climbed < LEVELS:
        n, climbed = -(-n // FANOUT), climbed + 1
    return climbed


def sweep_up(digests: list[str], levels: int) -> tuple[dict[tuple[int, int], list[str]], str]:
    """The children's digests of each node above ``digests`` by (level, place), and the
    digest of the topmost node."""
    queue = [(1, i // FANOUT, i % FANOUT, d) for i, d in enumerate(digests)]
    children: dict[tuple[int, int], list[str]] = {}
    while queue[0][0] <= levels:
        level, place = node = queue[0][:2]
        received = []
        while queue and queue[0][:2] == node:
            received.append(heappop(queue)[3])
        children[node] = received
        digest = sha256("".join(received).encode()).hexdigest()
        heappush(queue, (level + 1, place // FANOUT, place % FANOUT, digest))
    return children, queue[0][3]


def sweep_down(children: dict[tuple[int, int], list[str]], levels: int,
               above: tuple) -> Iterator[tuple]:
    """Every leaf's proof in order, as (before, after) by level; ``above`` is the topmost
    node's own."""
    queue = [(-levels, 0, above)]
    while queue:
        level, place, proof = heappop(queue)
        if level == 0:
            yield proof
            continue
        run = children[-level, place]
        for i in range(len(run)):
            siblings = "".join(run[:i]), "".join(run[i + 1:])
            heappush(queue, (level + 1, place * FANOUT + i, (siblings, *proof)))


def _block_tops(nodes: pa.Table) -> pa.Table:
    nodes = nodes.sort_by("place")
    tree, place, n = (nodes[c][0].as_py() for c in ("tree", "place", "n"))
    _, top = sweep_up(nodes["digest"].to_pylist(), _levels(n))
    return pa.table({"tree": [tree], "place": [place // BLOCK], "n": [-(-n // BLOCK)],
                     "digest": [top]})


def _proof_array(proofs: list[tuple]) -> pa.Array:
    steps = [s for p in proofs for s in p]
    ends = pc.cumulative_sum(pa.array([0] + [len(p) for p in proofs], pa.int32()))
    sides = [pa.array([s[i] for s in steps], pa.string()) for i in (0, 1)]
    return pa.ListArray.from_arrays(ends, pa.StructArray.from_arrays(sides, ["before", "after"]))


def _block_proofs(nodes: pa.Table, tops: pa.Table) -> pa.Table:
    nodes = nodes.sort_by("place")
    levels = _levels(nodes["n"][0].as_py())
    children, _ = sweep_up(nodes["digest"].to_pylist(), levels)
    above = tuple((s["before"], s["after"]) for s in tops["proof"][0].as_py())
    proofs = list(sweep_down(children, levels, above))
    same = lambda c: pa.array([tops[c][0].as_py()] * len(proofs), pa.string())
    kept = nodes.select([c for c in nodes.column_names if c not in ("n", "digest", "block")])
    return (kept.append_column("proof", _proof_array(proofs))
            .append_column("subroot", same("subroot")).append_column("root", same("root")))


def _climb(nodes: DataFrame) -> list[DataFrame]:
    """``nodes(tree, place, n, digest)`` and what each sweep, at least one, makes of them,
    up to one node a tree."""
    sweeps = [nodes]
    most = nodes.agg(F.max("n")).first()[0] or 0
    while len(sweeps) == 1 or most > 1:
        below = sweeps[-1].select("tree", "place", "n", "digest")
        tops = below.groupBy("tree", F.floor(F.col("place") / BLOCK).alias("block")).applyInArrow(
            _block_tops, "tree bigint, place bigint, n bigint, digest string")
        sweeps.append(stored(tops, "merkle_nodes"))
        most = -(-most // BLOCK)
    return sweeps


def _descend(sweeps: list[DataFrame], tops: DataFrame) -> DataFrame:
    """The first sweep's nodes with proofs, from ``tops(tree, place, proof, subroot, root)``."""
    for nodes in reversed(sweeps[:-1]):
        rest = [f for f in nodes.schema if f.name == "row"]
        schema = ", ".join(["tree bigint, place bigint",
                            *[f"row {f.dataType.simpleString()}" for f in rest],
                            f"proof {PROOF}, subroot string, root string"])
        blocks = nodes.withColumn("block", F.floor(F.col("place") / BLOCK))
        tops = (blocks.groupBy("tree", "block")
                .cogroup(tops.withColumnRenamed("place", "block").groupBy("tree", "block"))
                .applyInArrow(_block_proofs, schema))
    return tops


def prove(leaves: DataFrame, group: str, order: str, digest: str) -> DataFrame:
    """``leaves`` with subroot (their group's), root (of all) and proof.

    ``digest`` names the column of leaf digests, ``group`` and ``order`` those that
    place a leaf.
    """
    g = F.col("_group")
    rows = stored(leaves.select(
        F.struct(*[F.col(f"`{c}`") for c in leaves.columns]).alias("row"),
        F.col(f"`{group}`").alias("_group"), F.col(f"`{order}`").alias("_order"),
        F.col(f"`{digest}`").alias("digest")), "merkle_leaves")
    ranked = rank_all(rows, [g, F.col("_order"), F.col("digest")], "_rank")
    groups = stored(rank_all(ranked.groupBy("_group").agg(
        F.min("_rank").alias("_start"), F.count(F.lit(1)).alias("n")), [g], "tree"),
        "merkle_groups")
    of_group = groups.withColumnRenamed("_group", "_of")
    nodes = stored(ranked.join(of_group, g.eqNullSafe(F.col("_of"))).select(
        "tree", (F.col("_rank") - F.col("_start")).alias("place"), "n", "digest", "row"),
        "merkle_nodes")

    sweeps = _climb(nodes)
    subroots = sweeps[-1].select(
        F.lit(0).cast("bigint").alias("tree"), (F.col("tree") - 1).alias("place"),
        F.lit(groups.count()).cast("bigint").alias("n"), "digest",
        F.struct(F.col("tree").alias("tree"), F.col("digest").alias("digest")).alias("row"))
    top_sweeps = _climb(subroots)
    root = top_sweeps[-1].select(
        "tree", "place", F.array().cast(PROOF).alias("proof"),
        F.lit(None).cast("string").alias("subroot"), F.col("digest").alias("root"))
    tops = _descend(top_sweeps, root).select(
        F.col("row.tree").alias("tree"), F.lit(0).cast("bigint").alias("place"), "proof",
        F.col("row.digest").alias("subroot"), "root")
    added = ("subroot", "root", "proof")
    return _descend(sweeps, tops).select(
        *[F.col("row")[c].alias(c) for c in leaves.columns if c not in added], *added)


def audit(docs: DataFrame, received: str = "received") -> DataFrame:
    """Check what was received of every document against the root of the originals.

    ``docs`` has doc_id, source, lang, n_chars and text, and the text as it arrived in
    the column ``received``.  Each source is a group, ordered by doc_id.  Returns doc_id,
    leaf, subroot, root, proof_sha256 (a digest of the siblings, from the leaf up),
    folded_root (to which the received text leads) and verified.
    """
    leaf = lambda text: leaf_digest(*map(F.col, ("doc_id", "source", "lang", "n_chars", text)))
    proved = prove(docs.select("doc_id", "source", leaf("text").alias("leaf"),
                               leaf(received).alias("found")), "source", "doc_id", "leaf")
    siblings = F.array_join(F.transform("proof", lambda s: F.concat(s["before"], s["after"])), "")
    return proved.select("doc_id", "leaf", "subroot", "root", F.sha2(siblings, 256)
                         .alias("proof_sha256"), fold(F.col("found"), F.col("proof"))
                         .alias("folded_root")).withColumn(
        "verified", F.col("folded_root") == F.col("root"))

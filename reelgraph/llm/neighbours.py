"""Near-duplicate vectors by neighbour descent.

A neighbour graph holds for each vector its ``K`` nearest found so far.  It begins
with vectors that lie together in random projection orders and is refined by joins:
the neighbours of a common neighbour are compared with each other, and whoever is
nearer than a vector's furthest neighbour takes its place, until hardly any list
changes.  Edges at or above the threshold link vectors into groups.

A list whose members are all near-duplicates is saturated: there may be more.  Such
lists are enlarged to the whole group: every group is searched exactly, in double
precision and in pairs of blocks.  Links between groups can be missing only where the
lists at both ends are saturated, so the points with such lists are compared across
groups too, leaving out parts of groups that lie too far apart to hold a link.  No list
length therefore limits what is found.

Recall is audited on a sample compared with all vectors, each linked vector counting
alike however large its group.  Until the target is met, the search goes on with twice as
many further projections.  Equal vectors are searched once.

Edge cases: vectors that are null, zero, or hold a null, infinite or undefined
component link with nothing, as do vectors of different lengths.  Repeated ids are
counted as separate vectors.  An empty table gives an empty result.
"""

from __future__ import annotations

import math
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..operators.components import smallest_reachable
from ..operators.ranking import top_k_per_group
from ..settings import stored

K = 10
#: Projections up to ``FEW`` points; each doubling beyond adds one, since near points
#: share a run less often among more points.
PROJECTIONS, FEW, BITS = 4, 100_000, 30
RUN = 512
#: A round that changes a smaller share of all list entries is the last.
STILL = 0.002
AUDITED, RECALL = 1000, 0.95
SLACK = 1e-5
#: What a cosine in double precision may differ by between two ways to sum it.
ROUNDING = 1e-12
#: Points of a part of a group, and parts compared with each other in one piece.
PART, PARTS = 2048, 1024
LIST = "array<struct<far:float,id:bigint>>"


def unit_vectors(vectors: DataFrame) -> DataFrame:
    """(vec_id, v): unit vectors as packed doubles, null where nothing can link."""
    def rows(batches):
        for batch in batches:
            out = []
            for e in batch.column(1):
                x = np.array([np.nan if c is None else c for c in e.as_py() or ()], float)
                top = np.abs(x).max() if len(x) else 0.0
                if not np.isfinite(top) or top == 0:
                    out.append(None)
                else:
                    x = x / top
                    out.append((x / np.sqrt(x @ x)).tobytes())
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(out, pa.binary())],
                                             ["vec_id", "v"])

    return vectors.select(F.col("vec_id").cast("bigint"), "embedding").mapInArrow(
        rows, "vec_id bigint, v binary")


def _matrix(column: pa.Array, kind: type = np.float64) -> np.ndarray:
    rows = column.to_pylist()
    return np.frombuffer(b"".join(rows), kind).reshape(len(rows), -1)


def projections(n: int) -> int:
    """Projections to begin with for ``n`` points."""
    return PROJECTIONS + max(0, math.ceil(math.log2(max(n, 1) / FEW)))


def _projected(points: DataFrame, seed: int, orders: int) -> DataFrame:
    """Each point once per projection: (order, key, id, dims, f).

    A key's bits tell on which sides of random planes the point lies, so points
    with similar keys lie close together.
    """
    def rows(batches):
        for batch in batches:
            ids, sizes = batch.column(0), np.array(batch.column(1).to_pylist(), int)
            for dims in np.unique(sizes):
                at = pa.array(np.flatnonzero(sizes == dims))
                f = batch.column(2).take(at)
                x = _matrix(f, np.float32)
                for p in range(orders):
                    planes = np.random.default_rng([seed, p]).standard_normal((x.shape[1], BITS))
                    keys = (x @ planes > 0) @ (1 << np.arange(BITS)[::-1])
                    n = len(keys)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.full(n, p)), pa.array(keys.astype(np.int64)), ids.take(at),
                         pa.array(np.full(n, dims)), f], ["order", "key", "id", "dims", "f"])

    return points.select("id", "dims", "f").mapInArrow(
        rows, "order bigint, key bigint, id bigint, dims bigint, f binary")


def _nearest_in_runs(batches):
    """The K nearest of each point among ``RUN`` consecutive ones."""
    def solve(table):
        ids = table.column("id").to_numpy()
        x = _matrix(table.column("f").combine_chunks(), np.float32)
        far = -(x @ x.T)
        np.fill_diagonal(far, np.inf)
        k = min(K, len(ids) - 1)
        if k < 1:
            return None
        best = np.argpartition(far, k - 1, 1)[:, :k]
        return pa.RecordBatch.from_arrays(
            [pa.array(np.repeat(ids, k)), pa.array(ids[best].ravel()),
             pa.array(np.take_along_axis(far, best, 1).ravel())], ["id", "other", "far"])

    waiting: list[pa.RecordBatch] = []
    for batch in batches:
        waiting.append(batch)
        table = pa.Table.from_batches(waiting)
        while table.num_rows >= 2 * RUN:
            yield from _by_length(table.slice(0, RUN), solve)
            table = table.slice(RUN)
        waiting = table.to_batches()
    if waiting:
        yield from _by_length(pa.Table.from_batches(waiting), solve)


def _by_length(table: pa.Table, solve):
    group = table.column("order").to_numpy() * (1 << 32) + table.column("dims").to_numpy()
    for g in np.unique(group):
        found = solve(table.take(pa.array(np.flatnonzero(group == g))))
        if found is not None:
            yield found


def _lists(pairs: DataFrame) -> DataFrame:
    """(id, near): the K nearest of ``pairs(id, other, far)``, nearest first."""
    near = F.slice(F.array_sort(F.collect_set(F.struct("far", F.col("other").alias("id")))), 1, K)
    return pairs.groupBy("id").agg(near.cast(LIST).alias("near"))


def _compared(batches):
    """Compare the neighbours of each point with each other; give out what is nearer
    than a neighbour's furthest."""
    for batch in batches:
        around = batch.column(0)
        sizes = np.diff(around.offsets.to_numpy())
        flat = around.flatten()
        ids, worst = flat.field("id").to_numpy(), flat.field("worst").to_numpy()
        first = np.concatenate([[0], np.cumsum(sizes)[:-1]]).astype(int)
        x = _matrix(flat.field("f"), np.float32)
        for m in np.unique(sizes[sizes > 1]):
            at = first[sizes == m][:, None] + np.arange(m)
            for part in np.array_split(at, max(1, len(at) * m * m >> 21)):
                v = x[part]
                far = -(v @ v.transpose(0, 2, 1))
                better = (far < worst[part][:, :, None]) & (ids[part][:, :, None]
                                                            != ids[part][:, None, :])
                g, a, b = np.nonzero(better)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(ids[part[g, a]]), pa.array(ids[part[g, b]]),
                     pa.array(far[g, a, b])], ["id", "other", "far"])


PAIRS = "id bigint, other bigint, far float"


def refine(graph: DataFrame, points: DataFrame) -> DataFrame:
    """One round over ``graph(id, near)``; ``changed`` counts new list entries."""
    worst = F.when(F.size("near") < K, F.lit(float("inf"))).otherwise(
        F.element_at("near", -1)["far"]).cast("float")
    state = points.select("id", "dims", "f").join(graph.select("id", worst.alias("worst")), "id")
    forward = graph.select(F.col("id").alias("at"), F.explode("near.id").alias("id"))
    back = top_k_per_group(forward.select(F.col("id").alias("at"), F.col("at").alias("id")),
                           ["at"], [F.xxhash64("at", "id"), F.col("id")], K).select("at", "id")
    around = (forward.unionByName(back).distinct().join(state, "id").groupBy("at", "dims")
              .agg(F.collect_list(F.struct("id", "worst", "f")).alias("around")))
    found = around.select("around").mapInArrow(_compared, PAIRS)
    old = graph.select("id", F.explode("near").alias("n")).select(
        "id", F.col("n.id").alias("other"), F.col("n.far").alias("far"))
    new = _lists(found.unionByName(old))
    return stored(new.join(graph.select("id", F.col("near.id").alias("_old")), "id").select(
        "id", "near", F.size(F.array_except("near.id", "_old")).alias("changed")), "neighbours")


def neighbour_graph(points: DataFrame, seed: int, orders: int,
                    known: DataFrame | None = None) -> DataFrame:
    """(id, near) refined until it is still, from ``orders`` projections and a known graph."""
    spark = points.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    pairs = (_projected(points, seed, orders).repartitionByRange(parts, "order", "key", "id")
             .sortWithinPartitions("order", "key", "id").mapInArrow(_nearest_in_runs, PAIRS))
    if known is not None:
        pairs = pairs.unionByName(known.select("id", F.explode("near").alias("n")).select(
            "id", F.col("n.id").alias("other"), F.col("n.far").alias("far")))
    graph = stored(_lists(pairs), "neighbours")
    while True:
        graph = refine(graph, points)
        changed, entries = graph.agg(F.sum("changed"), F.sum(F.size("near"))).first()
        if not entries or changed <= STILL * entries:
            return graph.select("id", "near")


def _block_links(threshold: float):
    """Exact links between two blocks of a group: counts, and a forest that connects
    what is linked."""
    def solve(table: pa.Table) -> pa.Table:
        ids = table.column("id").to_numpy()
        copies = table.column("copies").to_numpy()
        block = table.column("block").to_numpy()
        x = _matrix(table.column("v").combine_chunks())
        slices = [slice(at, at + 512) for at in range(0, len(x), 512)]
        linked = np.empty((len(x), len(x)), bool)
        for s in slices:
            linked[s] = x[s] @ x.T >= threshold
        np.fill_diagonal(linked, False)
        # Within one block, pairs are counted where the block meets itself.
        if table.column("i")[0].as_py() != table.column("j")[0].as_py():
            linked &= block[:, None] != block[None, :]
        root = np.arange(len(ids))
        while True:
            lowest = np.concatenate([np.where(linked[s], root, len(ids)).min(1) for s in slices])
            new = np.minimum(root, lowest)
            new = new[new]
            if (new == root).all():
                break
            root = new
        return pa.table({"id": ids, "links": np.concatenate([linked[s] @ copies for s in slices]), "root": ids[root]})

    return solve


def exact_links(points: DataFrame, groups: DataFrame, threshold: float) -> DataFrame:
    """(id, links, root) rows of every pair of blocks of every group.

    Large groups are cut into blocks of at most 4096 points, and into at least
    eight from 1000 points on, so that they are shared by many tasks.
    """
    sizes = groups.groupBy("component").agg(F.count(F.lit(1)).alias("n"))
    n_blocks = F.greatest(F.ceil(F.col("n") / 4096), F.least(F.ceil(F.col("n") / 128), F.lit(8)))
    blocks = (groups.join(sizes.select("component", n_blocks.cast("int").alias("blocks")),
                          "component")
              .withColumn("block", F.pmod(F.xxhash64("node_id"), F.col("blocks")).cast("int")))
    pairs = (blocks.withColumn("with", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
             .select(F.col("node_id").alias("id"), "component", "block",
                     F.least("block", "with").alias("i"), F.greatest("block", "with").alias("j")))
    return (pairs.join(points.select("id", "v", "copies"), "id")
            .groupBy("component", "i", "j")
            .applyInArrow(_block_links(threshold), "id bigint, links bigint, root bigint"))


def _balls(table: pa.Table) -> pa.Table:
    """A centre and an angle around it for each part of a group in one bin."""
    table = table.sort_by([("component", "ascending"), ("part", "ascending")])
    x = _matrix(table.column("f").combine_chunks(), np.float32).astype(float)
    keys = np.stack([table.column(c).to_numpy() for c in ("component", "part")])
    first = np.flatnonzero(np.concatenate([[True], (keys[:, 1:] != keys[:, :-1]).any(0)]))
    sizes = np.diff(np.append(first, len(x)))
    centre = np.add.reduceat(x, first)
    length = np.sqrt((centre ** 2).sum(1, keepdims=True))
    # Any point will do where the sum has no direction.
    centre = np.where(length > 1e-6, centre / np.maximum(length, 1e-6), x[first])
    nearness = np.minimum.reduceat((x * np.repeat(centre, sizes, 0)).sum(1), first)
    at = table.take(pa.array(first))
    return pa.table({
        **{c: at.column(c) for c in ("component", "part", "bin", "dims")},
        "centre": pa.array([c.tobytes() for c in centre], pa.binary()),
        "radius": np.arccos(np.clip(nearness, -1, 1))})


def _within_reach(threshold: float):
    """Parts of different groups whose balls are near enough to hold a link: each with
    the bins of the others."""
    reach = np.arccos(threshold) + 2e-3

    def solve(table: pa.Table) -> pa.Table:
        component, part, bins, radius = (
            table.column(c).to_numpy() for c in ("component", "part", "bin", "radius"))
        x = _matrix(table.column("centre").combine_chunks())
        found = []
        for at in range(0, len(x), 512):
            rows = slice(at, at + 512)
            angle = np.arccos(np.clip(x[rows] @ x.T, -1, 1))
            near = angle <= reach + radius[rows, None] + radius
            a, b = np.nonzero(near & (component[rows, None] != component))
            found.append(np.unique(np.stack([a + at, bins[b]]), axis=1))
        a, other = np.concatenate(found, 1)
        return pa.table({"component": component[a], "part": part[a], "other": other})

    return solve


def _joined_groups(threshold: float):
    """Pairs of groups with a link between their points."""
    def solve(table: pa.Table) -> pa.Table:
        component = table.column("component").to_numpy()
        x = _matrix(table.column("f").combine_chunks(), np.float32)
        found = [np.empty((2, 0), np.int64)]
        for at in range(0, len(x), 512):
            rows = slice(at, at + 512)
            a, b = np.nonzero((x[rows] @ x.T >= threshold - SLACK)
                              & (component[rows, None] < component))
            found.append(np.unique(np.stack([component[a + at], component[b]]), axis=1))
        a, b = np.unique(np.concatenate(found, 1), axis=1)
        return pa.table({"node_a": a, "node_b": b})

    return solve


def links_between(points: DataFrame, graph: DataFrame, groups: DataFrame,
                  threshold: float) -> DataFrame:
    """(node_a, node_b): the groups, by their names, that links of points with
    saturated lists join."""
    full = graph.where((F.size("near") >= K) & (F.element_at("near", -1)["far"]
                                                <= -(threshold - SLACK))).select("id")
    members = full.join(groups, F.col("id") == F.col("node_id")).select("id", "component")
    sizes = stored(members.groupBy("component").agg(F.count(F.lit(1)).alias("n")), "vector_groups")
    n_groups, n = sizes.agg(F.count(F.lit(1)), F.sum("n")).first()
    if n_groups < 2:
        return sizes.select(F.col("component").alias("node_a"),
                            F.col("component").alias("node_b")).where(F.lit(False))
    part = F.pmod(F.xxhash64("id"), F.ceil(F.col("n") / PART))
    where = F.pmod(F.xxhash64("component", "part"), F.lit(-(-n // PART)))
    members = stored(members.join(sizes, "component").withColumn("part", part)
                     .withColumn("bin", where).join(points.select("id", "dims", "f"), "id")
                     .select("component", "part", "bin", "dims", "f"), "vector_members")
    balls = stored(members.groupBy("dims", "bin").applyInArrow(
        _balls, "component bigint, part bigint, bin bigint, dims bigint, centre binary, "
        "radius double"), "vector_balls")
    pieces = -(-balls.count() // PARTS)
    piece = F.pmod(F.xxhash64("part", "component"), F.lit(pieces))
    near = (_paired(balls.withColumn("piece", piece), "piece",
                    F.explode(F.sequence(F.lit(0), F.lit(pieces - 1))))
            .groupBy("dims", "i", "j").applyInArrow(
                _within_reach(threshold), "component bigint, part bigint, other bigint")
            .distinct())
    return (_paired(members.join(near, ["component", "part"]), "bin", F.col("other"))
            .groupBy("dims", "i", "j").applyInArrow(
                _joined_groups(threshold), "node_a bigint, node_b bigint").distinct())


def _paired(rows: DataFrame, own: str, other: Column) -> DataFrame:
    """Add ``i`` and ``j``, the lesser and the greater of two numbers."""
    return rows.withColumn("_with", other).select(
        "*", F.least(own, "_with").alias("i"), F.greatest(own, "_with").alias("j"))


def audit(points: DataFrame, links: DataFrame, threshold: float) -> float:
    """Share of a point's links that were found, averaged over the linked ones among
    ``AUDITED`` points compared with all."""
    sample = points.orderBy(F.xxhash64("id")).limit(AUDITED).select("id", "v").collect()
    by_size: dict[int, tuple] = {}
    for size in {len(r.v) for r in sample}:
        rows = [r for r in sample if len(r.v) == size]
        by_size[size] = (np.array([r.id for r in rows]),
                         np.frombuffer(b"".join(bytes(r.v) for r in rows)).reshape(len(rows), -1))

    def rows(batches):
        for batch in batches:
            sizes = np.array([len(v) for v in batch.column(1).to_pylist()], int)
            for size in set(sizes.tolist()) & set(by_size):
                at = np.flatnonzero(sizes == size)
                ids, x = by_size[size]
                near = _matrix(batch.column(1).take(pa.array(at))) @ x.T >= threshold + ROUNDING
                near &= batch.column(0).to_numpy()[at][:, None] != ids
                links_here = batch.column(2).to_numpy()[at] @ near
                yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array(links_here)],
                                                 ["id", "all"])

    true = (points.select("id", "v", "copies").mapInArrow(rows, "id bigint, all bigint")
            .groupBy("id").agg(F.sum("all").alias("all")))
    share = true.where(F.col("all") > 0).join(links, "id", "left").agg(
        F.avg(F.least(F.coalesce("links", F.lit(0)), "all") / F.col("all"))).first()[0]
    return 1.0 if share is None else share


def near_duplicates(vectors: DataFrame, threshold: float = 0.95) -> DataFrame:
    """One row per row of ``vectors(vec_id, embedding)``: vec_id, n_links (other
    vectors with a cosine of at least ``threshold``), component_id (the smallest
    vec_id reachable over links) and kept (whether it is the vector's own)."""
    units = stored(unit_vectors(vectors), "unit_vectors")
    points = stored(_with_floats(units.where(F.col("v").isNotNull()).groupBy("v").agg(
        F.coalesce(F.min("vec_id"), F.lit(-1)).alias("id"), F.count(F.lit(1)).alias("copies"))),
        "vector_points")
    graph, orders = None, projections(points.count())
    for attempt in count():
        graph = neighbour_graph(points, attempt, orders << attempt, graph)
        near = graph.select(F.col("id").alias("node_a"), F.explode("near").alias("n")).where(
            F.col("n.far") <= -(threshold - SLACK)).select("node_a", F.col("n.id").alias("node_b"))
        groups = stored(smallest_reachable(near), "vector_components")
        between = stored(links_between(points, graph, groups, threshold), "vector_bridges")
        if not between.isEmpty():
            groups = smallest_reachable(near.unionByName(between))
        found = stored(exact_links(points, groups, threshold), "vector_links")
        links = found.groupBy("id").agg(F.sum("links").alias("links"))
        if audit(points, links, threshold) >= RECALL:
            break
    groups = smallest_reachable(found.select(F.col("id").alias("node_a"),
                                             F.col("root").alias("node_b")))
    per_point = (points.select("v", "id", "copies").join(links, "id", "left")
                 .join(groups, F.col("id") == F.col("node_id"), "left")
                 .select("v", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                         F.coalesce("component", "id").alias("component_id")))
    return units.join(per_point, "v", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("bigint").alias("n_links"),
        F.coalesce("component_id", "vec_id").alias("component_id"),
        F.coalesce(F.coalesce("component_id", "vec_id") == F.col("vec_id"), F.lit(True))
        .alias("kept"))


def _with_floats(points: DataFrame) -> DataFrame:
    """Add ``f``, the vectors in single precision for the search, and their length."""
    def rows(batches):
        for batch in batches:
            f = [np.frombuffer(v).astype(np.float32).tobytes() for v in batch.column(0).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array([len(x) // 4 for x in f], pa.int64()),
                 pa.array(f, pa.binary())], ["v", "id", "copies", "dims", "f"])

    return points.mapInArrow(rows, "v binary, id bigint, copies bigint, dims bigint, f binary")

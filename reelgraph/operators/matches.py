"""Graph pattern matches as distributed joins.

A one-hop pattern ``(p:Label)-[:REL]->(m:Movie)`` is the credits table
filtered on rel_type, joined to the person nodes carrying the label and to
the film nodes.  Two-hop patterns join two one-hop match tables on the film
*node* (never on imdb_id, which is neither unique nor non-null).

Join notes for large inputs: both joins are equi-joins on node ids.  The
person side is filtered on its label before the join and only
(node_id, person_id, name) is read; AQE broadcasts it when its measured size
is small and otherwise splits the skewed ``Uncredited`` partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..sources.tables import Graph
from .pairing import joined_evenly, joined_in_blocks, spread

ACTOR = ("Actor", "ACTS_IN")
DIRECTOR = ("Director", "DIRECTED")


def labelled_persons(g: Graph, label: str) -> DataFrame:
    """Person nodes whose labels contain ``label`` (exact, case-sensitive)."""
    return (g.persons.where(F.array_contains("labels", label))
            .select(F.col("node_id").alias("person_node"), "person_id", "name"))


def film_nodes(g: Graph) -> DataFrame:
    return g.movies.select(F.col("node_id").alias("movie_node"), "imdb_id")


def role_credits(g: Graph, role=ACTOR) -> DataFrame:
    """One row per credit of ``role`` between existing, labelled endpoints.

    Columns: movie_node, person_node, person_id, name, imdb_id.  Repeated
    credits stay repeated.
    """
    label, rel_type = role
    edges = g.credits.where(F.col("rel_type") == rel_type).select(
        "person_node", "movie_node")
    return (edges.join(labelled_persons(g, label), "person_node")
            .join(film_nodes(g), "movie_node"))


def role_edges(g: Graph, role=ACTOR) -> DataFrame:
    """(person_node, movie_node) of every credit of ``role``, one per row,
    hash-partitioned by film.

    Partitioning by film once lets the per-(film, person) aggregate, the
    per-film joins and the film self-joins of the pair plans all reuse this
    one exchange; Spark reuses it when two sides of a plan read it.  Many credits
    are dealt out to more tasks.
    """
    edges = _edges(g, role)
    return spread(edges.repartition("movie_node"), edges.count(), "movie_node")


def _edges(g: Graph, role) -> DataFrame:
    return g.credits.where(F.col("rel_type") == role[1]).select("person_node", "movie_node")


def most_pairs(g: Graph, role=ACTOR, other=ACTOR) -> int:
    """How many pairs of a person of ``role`` and one of ``other`` the films have, at most:
    a person who is credited repeatedly on a film counts once."""
    of = lambda r: F.count_if(F.col("rel_type") == r[1])
    ends = spread(g.credits.select("movie_node", "person_node", "rel_type"), g.credits.count(),
                  "movie_node")
    return (ends.distinct()
            .groupBy("movie_node").agg((of(role) * of(other)).alias("_pairs"))
            .agg(F.sum("_pairs")).first()[0] or 0)


def collapsed_role_credits(g: Graph, role=ACTOR) -> DataFrame:
    """Credits of ``role`` collapsed to (movie_node, person_node, k).

    ``k`` is the number of credit rows between the two nodes.  Collapsing
    first keeps repeated credits from multiplying pair rows; pair weights
    are rebuilt from ``k`` (see ``coactor_pair_weights``).  Columns also
    include person_id, name and imdb_id; only labelled persons and existing
    films remain.
    """
    label = role[0]
    edges = (role_edges(g, role).groupBy("movie_node", "person_node")
             .agg(F.count(F.lit(1)).alias("k")))
    return (joined_evenly(edges, labelled_persons(g, label), "person_node", _edges(g, role).count())
            .join(film_nodes(g), "movie_node"))


def person_film_counts(g: Graph, role=ACTOR) -> DataFrame:
    """(movie_node, person_node, k) for ``role`` without the person join.

    For plans that aggregate to the person first and attach names after.
    Films must exist; labels are checked when persons are joined later.
    """
    edges = (role_edges(g, role).groupBy("movie_node", "person_node")
             .agg(F.count(F.lit(1)).alias("k")))
    films = g.movies.select(F.col("node_id").alias("movie_node"))
    return edges.join(films, "movie_node")


def person_groups(g: Graph, label: str) -> tuple[DataFrame, DataFrame]:
    """Answers group people by (person_id, name), nulls being group values.

    Returns (members, groups): members maps each labelled person node to its
    group id ``gid`` (the smallest node id of the group); groups holds one
    row per gid with its person_id and name.  Pair plans work on gids, which
    are longs, and attach ids and names only to their (much smaller) result.
    """
    persons = labelled_persons(g, label)
    groups = persons.groupBy("person_id", "name").agg(F.min("person_node").alias("gid"))
    members = persons.join(
        groups.withColumnRenamed("person_id", "_pid").withColumnRenamed("name", "_name"),
        persons["person_id"].eqNullSafe(F.col("_pid"))
        & persons["name"].eqNullSafe(F.col("_name"))).select("person_node", "gid")
    return members, groups


def group_film_counts(g: Graph, role=ACTOR) -> tuple[DataFrame, DataFrame]:
    """(movie_node, gid, k): credit rows of each person group per film.

    Collapsing a group's nodes into one is exact for every pair weight: the
    k_a * k_b matches between different nodes and the k * (k - 1) matches of
    a node with itself add up to K_G * K_H between groups and K * (K - 1)
    within one.  Also returns the groups table (gid, person_id, name).
    """
    members, groups = person_groups(g, role[0])
    films = g.movies.select(F.col("node_id").alias("movie_node"))
    edges = _edges(g, role)
    n = edges.count()
    counts = (spread(joined_evenly(edges, members, "person_node", n), n, "movie_node")
              .join(films, "movie_node")
              .groupBy("movie_node", "gid").agg(F.count(F.lit(1)).alias("k")))
    return counts, groups


def filmography(g: Graph, role=ACTOR, id_name="actor_id") -> DataFrame:
    """Every match of one role: imdb_id, person id and name per credit row."""
    return role_credits(g, role).select(
        "imdb_id", F.col("person_id").alias(id_name), "name")


def actor_director_matches(g: Graph) -> DataFrame:
    """Every (actor credit, director credit) pair on the same film node."""
    a = role_credits(g, ACTOR).select(
        "movie_node", "imdb_id",
        F.col("name").alias("name_actor"), F.col("person_id").alias("actor_id"))
    d = role_credits(g, DIRECTOR).select(
        "movie_node",
        F.col("person_id").alias("director_id"),
        F.col("name").alias("name_director"))
    return a.join(d, "movie_node")


def weighted_actor_director_pairs(g: Graph) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Actor group - director group pairs per film with their match count.

    w = K_actor * K_director: every combination of the two groups' credit
    rows on the film is a separate match.  Returns (pairs, actor groups,
    director groups); pairs has movie_node, actor_gid, director_gid, w.
    """
    a, actors = group_film_counts(g, ACTOR)
    d, directors = group_film_counts(g, DIRECTOR)
    pairs = (a.select("movie_node", F.col("gid").alias("actor_gid"), F.col("k").alias("k_a"))
             .join(d.select("movie_node", F.col("gid").alias("director_gid"),
                            F.col("k").alias("k_d")), "movie_node")
             .withColumn("w", F.col("k_a") * F.col("k_d")).drop("k_a", "k_d"))
    return pairs, actors, directors


def coactor_pair_weights(g: Graph, film_side: DataFrame | None = None,
                         unordered: bool = False, distinct_ids: bool = False,
                         named: bool = False) -> tuple[DataFrame, DataFrame]:
    """Actor group pairs per film with their match multiplicity.

    A match is an ordered pair of two *different* credit rows on one film
    node.  For groups G != H with K_G and K_H rows that gives K_G * K_H
    matches; a group pairs with itself K * (K - 1) times.  Pairs of weight 0
    are dropped.  With ``unordered`` only gid1 <= gid2 is produced (each
    unordered pair once); the measures of (G, H) and (H, G) are equal.  With
    ``distinct_ids`` groups pair only if their person ids are known and differ.
    With ``named`` each side takes its person id and name along (person_id1, name1, ...),
    which joins them to the credits and not to the far more numerous pairs.

    ``film_side`` optionally adds per-film measure columns, joined on the
    first side only and before pairing, so duplicate metadata rows are not
    squared and films without measures never expand into pairs.  Very large casts are
    cut into blocks, so their pairs are made by many tasks.

    Returns (pairs, groups): pairs has movie_node, gid1, gid2, w and
    film_side's columns; groups maps gid to person_id and name.
    """
    counts, groups = group_film_counts(g, ACTOR)
    ids = []
    if distinct_ids:
        counts = counts.join(groups.where(F.col("person_id").isNotNull())
                             .select("gid", "person_id"), "gid")
        ids = ["person_id"]
    elif named:
        counts = counts.join(groups, "gid")
        ids = ["person_id", "name"]
    own = lambda i: [F.col(c).alias(f"{c}{i}") for c in ("gid", "k", *ids)]
    left = counts.select("movie_node", *own(1))
    if film_side is not None:
        left = left.join(film_side, "movie_node")
    right = counts.select("movie_node", *own(2))
    # A film has at least as many credits as groups, and they are cheaper to count.
    cast = g.credits.where(F.col("rel_type") == ACTOR[1]).select("movie_node")
    pairs = joined_in_blocks(left, right, "movie_node", cast, cast)
    if unordered:
        pairs = pairs.where(F.col("gid1") <= F.col("gid2"))
    if distinct_ids:
        pairs = pairs.where(F.col("person_id1") != F.col("person_id2")).drop("person_id1", "person_id2")
    same = F.col("gid1") == F.col("gid2")
    w = F.when(same, F.col("k1") * (F.col("k1") - 1)).otherwise(
        F.col("k1") * F.col("k2"))
    return pairs.withColumn("w", w).where(F.col("w") > 0).drop("k1", "k2"), groups


def named_pairs(pairs: DataFrame, groups: DataFrame, sides) -> DataFrame:
    """Attach (id, name) of each side's group: sides is [(gid_col, id, name)]."""
    out = pairs
    for gid_col, id_name, name_name in sides:
        out = out.join(groups.select(F.col("gid").alias(gid_col),
                                     F.col("person_id").alias(id_name),
                                     F.col("name").alias(name_name)), gid_col)
    return out


def expand_weights(pairs: DataFrame, weight: str = "w") -> DataFrame:
    """Repeat each row ``weight`` times, turning weighted pairs into a bag."""
    return (pairs.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col(weight))))
            .drop("_copy", weight))


def coactor_matches(g: Graph) -> DataFrame:
    """Every co-actor match as its own row, both orders, per the bag rule."""
    pairs, _ = coactor_pair_weights(g, film_side=film_nodes(g), named=True)
    return expand_weights(pairs).select(
        "imdb_id", F.col("name1").alias("name_actor1"), F.col("person_id1").alias("actor1_id"),
        F.col("person_id2").alias("actor2_id"), F.col("name2").alias("name_actor2"))


def distinct_actor_films(g: Graph) -> DataFrame:
    """Distinct (movie_node, person_node) for acting credits of actors."""
    return collapsed_role_credits(g, ACTOR).select("movie_node", "person_node")

"""Films settled from both sources, months put together from blocks, and words of films.

All titles, names and keys are made up for the tests.
"""

import datetime as dt
import math

from reelgraph.plans import catalogue, monthly, search
from reelgraph.sources.tables import METADATA_SCHEMA, MOVIES_SCHEMA

DAY = dt.date(2001, 2, 3)


def _movies(spark, rows):
    return spark.createDataFrame([(n, k, t, d, None, None) for n, k, t, d in rows], MOVIES_SCHEMA)


def _meta(spark, rows):
    names = [f.name for f in METADATA_SCHEMA.fields]
    return spark.createDataFrame([tuple(r.get(c) for c in names) for r in rows], METADATA_SCHEMA)


def test_films_are_joined_through_chains_and_settled_by_majority(spark):
    movies = _movies(spark, [
        (7, "tt1", "A", DAY), (3, " TT1", "B", DAY), (5, "1", "C", DAY),  # one key, three spellings
        (9, None, "D", DAY), (8, "tt8", "D", DAY),  # one metadata row found by title
        (2, "", "E", DAY), (1, "", "F", DAY),  # empty keys equal nothing, but share a row
        (10, None, "G", DAY), (11, None, "G", DAY)])  # nothing in common
    meta = _meta(spark, [
        {"imdb_id": "tt1", "revenue": 5, "budget": 1}, {"imdb_id": "tt1", "revenue": 5, "budget": 2},
        {"imdb_id": "TT1 ", "revenue": 9}, {"imdb_id": "tt4", "title": "D", "release_date": DAY},
        {"imdb_id": "", "revenue": 3}])
    links = catalogue.linked_rows(movies, meta)
    films = catalogue.films_of_nodes(movies, links)
    assert dict(map(tuple, films.collect())) == {
        7: 3, 3: 3, 5: 3, 9: 8, 8: 8, 2: 1, 1: 1, 10: 10, 11: 11}
    rows = catalogue.film_catalogue(films, links).collect()
    assert sorted((r.film_node, r.nodes, r.metadata_rows, r.revenue, r.budget) for r in rows) == [
        (1, 2, 1, 3, None), (3, 3, 3, 5, 2), (8, 2, 1, None, None), (10, 1, 0, None, None),
        (11, 1, 0, None, None)]


def test_blocks_cover_each_month_of_a_span_once(spark):
    months = 21
    spans = spark.createDataFrame([(a, b) for a in range(months) for b in range(a + 1, months + 1)],
                                  "at int, until int")
    for at, until, blocks in spans.select("*", monthly._blocks(months)).collect():
        covered = [m for b in blocks for m in range(b["first"], b["last"] + 1)]
        assert sorted(covered) == list(range(at, until))
        assert len(blocks) <= 2 * months.bit_length()


def test_words_of_films(spark):
    movies = _movies(spark, [(1, "tt1", "Café 2", None), (2, "tt2", "CAFE\u0301, l'heure", None),
                             (3, None, "...", None), (4, None, None, None)])
    meta = _meta(spark, [{"imdb_id": "tt1", "overview": "café"}] * 2 + [{"overview": "lost"}])
    rows = {(r.word, r.node_id): (r["count"], r.weight)
            for r in search.film_text_index(movies, meta).collect()}
    assert {k: c for k, (c, _) in rows.items()} == {
        ("café", 1): 2, ("2", 1): 1, ("café", 2): 1, ("l", 2): 1, ("heure", 2): 1}
    assert math.isclose(rows["café", 1][1], math.log(1 + 0.5 / 2.5) * 2.2 * 2 / 3.2)
    assert search.film_text_index(movies.where("node_id > 2"), meta).count() == 0

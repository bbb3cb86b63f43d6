"""A hand-built eight-film graph where the likely mistakes change an answer.

All names, ids and measures are made up for the tests.
"""

from decimal import Decimal

from reelgraph.sources.tables import (CREDITS_SCHEMA, METADATA_SCHEMA,
                                      MOVIES_SCHEMA, PERSONS_SCHEMA, Graph)

PEOPLE = [  # node_id = person_id, name, labels
    (1, "Ana", ["Actor"]),
    (2, "Bruno", ["Actor"]),            # credited twice in one film
    (3, "Célia", ["Actor", "Director"]),  # both roles in one film
    (4, "Davi", ["Director"]),          # films with null measures
    (5, "Ana", ["Actor"]),              # namesake of 1
    (6, 'Eva "E"', ["Actor"]),          # quotes; null aggregates
    (7, "Fábio", ["Director"]),         # no film with metadata
    (8, "Gil", ["User"]),               # acting edge without the label
]

FILMS = [  # node_id, imdb_id, actors (one credit each), directors
    (101, "tt1", [1, 2, 8], [4]),
    (102, "tt2", [1, 2, 2], [4]),
    (103, "tt3", [1, 3], [3]),
    (104, "tt4", [3, 5], [3]),
    (105, None, [1], []),
    (106, "tt6", [2], [7]),
    (107, "tt1", [3], []),              # shares a key with 101; casts must not pair
    (108, "tt8", [1, 6], [4]),
]

METADATA = [  # imdb_id, vote_average, revenue, budget, popularity
    ("tt1", "8.0", 100, 40, "10.0"),
    ("tt2", "6.0", 300, None, "5.0"),
    ("tt3", "10.0", 0, 20, "1.0"),
    ("tt4", "9.0", 50, 10, "2.0"),
    ("tt4", "9.0", 50, 10, "2.0"),
    ("tt8", None, None, 30, None),
    ("tt9", "5.0", 999, 1, "99.0"),
    (None, "1.0", 777, 7, "77.0"),
]


def _dec(x):
    return None if x is None else Decimal(x)


def fixture(spark):
    persons = spark.createDataFrame(
        [(n, n, name, labels, None, None) for n, name, labels in PEOPLE], PERSONS_SCHEMA)
    movies = spark.createDataFrame(
        [(n, k, None, None, None, None) for n, k, _, _ in FILMS], MOVIES_SCHEMA)
    credits = spark.createDataFrame(
        [(p, n, "ACTS_IN", None) for n, _, actors, _ in FILMS for p in actors]
        + [(p, n, "DIRECTED", None) for n, _, _, directors in FILMS for p in directors],
        CREDITS_SCHEMA)
    meta = spark.createDataFrame(
        [(k, None, None, _dec(v), None, r, b, _dec(p), None)
         for k, v, r, b, p in METADATA], METADATA_SCHEMA)
    return Graph(persons, movies, credits), meta

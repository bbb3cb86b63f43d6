"""An index for finding films by the words of their titles and plots.

A word weighs more the rarer it is among films and the more often a film uses it, with
less gain from each repetition and in longer texts (Okapi BM25).
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from ..settings import stored

WORD = r"[\p{L}\p{M}\p{Nd}]+"
#: How soon repetitions stop to count, and how much a text's length does.
SATURATION, LENGTH_SHARE = 1.2, 0.75


@F.pandas_udf(StringType())
def _composed(text: pd.Series) -> pd.Series:
    return text.str.normalize("NFC") if text.notna().any() else text


def words(text: Column) -> Column:
    """The words of ``text`` in lower case, accents joined to their letters."""
    # Plain ASCII is composed already and is not sent to Python.
    other = F.when(text.rlike(r"[^\x00-\x7F]"), text)
    return F.regexp_extract_all(F.lower(F.coalesce(_composed(other), text)), F.lit(WORD), F.lit(0))


def film_text_index(movies: DataFrame, meta: DataFrame) -> DataFrame:
    """(word, node_id, count, weight) for every word of every film.

    A film's text is its title and each different overview under exactly its key.
    """
    plots = meta.where(F.col("overview").isNotNull()).select("imdb_id", "overview").distinct()
    texts = movies.select("node_id", F.col("title").alias("text")).unionByName(
        movies.select("node_id", "imdb_id").join(plots, "imdb_id")
        .select("node_id", F.col("overview").alias("text")))
    found = texts.select("node_id", words(F.col("text")).alias("words"))
    counts = stored(found.select("node_id", F.explode("words").alias("word"))
                    .groupBy("word", "node_id").agg(F.count(F.lit(1)).alias("count")), "film_words")
    lengths = counts.groupBy("node_id").agg(F.sum("count").alias("length"))
    holders = counts.groupBy("word").agg(F.count(F.lit(1)).alias("films"))
    films, mean = lengths.agg(F.count(F.lit(1)), F.avg("length")).first()
    rarity = F.log(1 + (films - F.col("films") + 0.5) / (F.col("films") + 0.5))
    relative = 1 - LENGTH_SHARE + LENGTH_SHARE * F.col("length") / F.lit(mean).cast("double")
    weight = (rarity * (SATURATION + 1) * F.col("count")
              / (F.col("count") + SATURATION * relative))
    return (counts.join(holders, "word").join(lengths, "node_id")
            .select("word", "node_id", "count", weight.alias("weight")))


FILM_TEXT_INDEX_SQL = """
WITH t AS (SELECT node_id, title AS text FROM movies
           UNION ALL SELECT DISTINCT m.node_id, d.overview
           FROM movies m JOIN movie_metadata d ON d.imdb_id = m.imdb_id),
w AS (SELECT node_id, unnest(regexp_extract_all(lower(nfc_normalize(text)),
        '[\\p{L}\\p{M}\\p{Nd}]+')) AS word FROM t WHERE text IS NOT NULL),
c AS (SELECT word, node_id, count(*) AS c FROM w GROUP BY ALL),
l AS (SELECT node_id, sum(c) AS l FROM c GROUP BY ALL),
n AS (SELECT word, count(*) AS n FROM c GROUP BY ALL),
a AS (SELECT count(*) AS total, avg(l) AS mean FROM l)
SELECT c.word, c.node_id, c.c AS count, ln(1 + (total - n + 0.5) / (n + 0.5)) * 2.2 * c.c
       / (c.c + 1.2 * (0.25 + 0.75 * l / mean)) AS weight
FROM c JOIN l USING (node_id) JOIN n USING (word) CROSS JOIN a
"""

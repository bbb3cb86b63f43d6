"""Typed access to the stored tables.

The graph is exported as three tables (person nodes, film nodes, credit
edges); film measures live in a separate metadata table keyed by an
IMDb-style id; raw rows of incoming metadata CSV drops live in the feed
table.  Each reader applies a fixed schema, so a file with a drifted type
fails loudly instead of silently changing an answer, and selects only the
columns a plan needs, which Catalyst turns into a pruned Parquet
``ReadSchema``.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (ArrayType, DateType, DecimalType, IntegerType,
                               LongType, StringType, StructField, StructType,
                               TimestampType)

MEASURE = DecimalType(18, 6)

PERSONS_SCHEMA = StructType([
    StructField("node_id", LongType()),
    StructField("person_id", LongType()),
    StructField("name", StringType()),
    StructField("labels", ArrayType(StringType())),
    StructField("birthday", DateType()),
    StructField("biography", StringType()),
])

MOVIES_SCHEMA = StructType([
    StructField("node_id", LongType()),
    StructField("imdb_id", StringType()),
    StructField("title", StringType()),
    StructField("released", DateType()),
    StructField("runtime", IntegerType()),
    StructField("language", StringType()),
])

CREDITS_SCHEMA = StructType([
    StructField("person_node", LongType()),
    StructField("movie_node", LongType()),
    StructField("rel_type", StringType()),
    StructField("role", StringType()),
])

METADATA_SCHEMA = StructType([
    StructField("imdb_id", StringType()),
    StructField("title", StringType()),
    StructField("release_date", DateType()),
    StructField("vote_average", MEASURE),
    StructField("vote_count", LongType()),
    StructField("revenue", LongType()),
    StructField("budget", LongType()),
    StructField("popularity", MEASURE),
    StructField("overview", StringType()),
])

FEED_SCHEMA = StructType([
    StructField("file_name", StringType()),
    StructField("line_no", LongType()),
    StructField("received_at", TimestampType()),
    StructField("changed_at", TimestampType()),
    StructField("imdb_id", StringType()),
    StructField("budget", StringType()),
    StructField("revenue", StringType()),
    StructField("popularity", StringType()),
    StructField("vote_average", StringType()),
    StructField("vote_count", StringType()),
    StructField("overview", StringType()),
])

SCHEMAS = {
    "persons": PERSONS_SCHEMA,
    "movies": MOVIES_SCHEMA,
    "credits": CREDITS_SCHEMA,
    "movie_metadata": METADATA_SCHEMA,
    "metadata_feed": FEED_SCHEMA,
}


@dataclass(frozen=True)
class Graph:
    """The credits graph as three DataFrames.

    persons(node_id, person_id, name, labels, ...): person nodes; node_id is
        the node identity, person_id the domain id property.
    movies(node_id, imdb_id, ...): film nodes; imdb_id links to metadata.
    credits(person_node, movie_node, rel_type, role): one row per edge, no
        edge id, repeats allowed.
    """

    persons: DataFrame
    movies: DataFrame
    credits: DataFrame


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str,
               fmt: str = "parquet") -> DataFrame:
    """Read one stored table under ``root`` with its fixed schema."""
    schema = SCHEMAS[name]
    df = spark.read.format(fmt).load(table_path(root, name) if fmt == "parquet"
                                     else f"{root.rstrip('/')}/{name}")
    return conform(df, schema)


def conform(df: DataFrame, schema: StructType) -> DataFrame:
    """Cast and order columns to ``schema``; a missing column is an error."""
    missing = [f.name for f in schema.fields if f.name not in df.columns]
    if missing:
        raise ValueError(f"missing columns {missing}")
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name)
                       for f in schema.fields])


def read_graph(spark: SparkSession, root: str) -> Graph:
    """The graph tables stored under ``root``."""
    return Graph(read_table(spark, root, "persons"),
                 read_table(spark, root, "movies"),
                 read_table(spark, root, "credits"))


def read_metadata(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "movie_metadata")


def read_feed(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "metadata_feed")

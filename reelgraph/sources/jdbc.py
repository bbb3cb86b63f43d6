"""Reading the film metadata table from a relational database over JDBC.

A plain ``spark.read.jdbc(url, table)`` is one partition: one task pulls the
whole table.  ``read_metadata_jdbc`` reads in parallel, split on a numeric
column: the bounds come from one ``min``/``max`` query pushed to the
database, and Spark issues ``num_partitions`` range queries.  Spark's first
range also carries ``OR column IS NULL``, so rows with a null split value
(revenue is often null) are read exactly once, and values outside the
bounds fall into the first or last range, so no row is lost or doubled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from .tables import METADATA_SCHEMA, conform


def read_table_jdbc(spark: SparkSession, url: str, table: str,
                    properties: dict | None = None, split_column: str | None = None,
                    num_partitions: int = 8, fetch_size: int = 10_000) -> DataFrame:
    """A database table as a DataFrame, read in parallel when a split column is given."""
    props = dict(properties or {})
    props.setdefault("fetchsize", str(fetch_size))
    if not split_column or num_partitions <= 1:
        return spark.read.jdbc(url, table, properties=props)
    bounds_query = (f"(SELECT MIN({split_column}) AS lo, MAX({split_column}) AS hi "
                    f"FROM {table}) bounds")
    lo, hi = spark.read.jdbc(url, bounds_query, properties=props).first()
    if lo is None:
        return spark.read.jdbc(url, table, properties=props)
    lo, hi = int(lo), int(hi)
    parts = max(1, min(num_partitions, hi - lo + 1))
    return spark.read.jdbc(url, table, column=split_column, lowerBound=lo,
                           upperBound=hi + 1, numPartitions=parts,
                           properties=props)


def read_metadata_jdbc(spark: SparkSession, url: str, table: str = "movie_metadata",
                       properties: dict | None = None, split_column: str = "revenue",
                       num_partitions: int = 8) -> DataFrame:
    """The film metadata table over JDBC, typed to the metadata schema."""
    df = read_table_jdbc(spark, url, table, properties, split_column, num_partitions)
    return conform(df, METADATA_SCHEMA)


def write_table_jdbc(df: DataFrame, url: str, table: str,
                     properties: dict | None = None, mode: str = "errorifexists",
                     column_types: str | None = None) -> None:
    """Write a DataFrame to a database table (one connection per partition)."""
    writer = df.write.mode(mode)
    if column_types:
        writer = writer.option("createTableColumnTypes", column_types)
    writer.jdbc(url, table, properties=dict(properties or {}))

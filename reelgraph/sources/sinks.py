"""Writing answers as JSON lines with null fields kept.

Spark's JSON writer drops null fields by default; an answer's consumer
expects every key, so ``ignoreNullFields`` is turned off.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def write_json(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """One JSON object per row under ``path``, null fields kept."""
    df.write.mode(mode).option("ignoreNullFields", "false").json(path)


def read_json(spark: SparkSession, path: str, schema) -> DataFrame:
    """Read answers written by ``write_json`` back with their schema."""
    return spark.read.schema(schema).json(path)

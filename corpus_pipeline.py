"""From raw documents to training sequences, in five stages.

``STAGES`` lists (name, function).  Each function takes (spark, docs, root) and
returns what the next one works on, with the columns of documents; the last returns
the training sequences.  Every stage is written as Parquet in the shared work folder
and read again, so a lost executor never costs more than the stage at work.

Rows are told apart by doc_id.  Rows that share one, or have none, are kept or dropped
together: kept if any of them is.  Documents are joined to the ids that go, which are fewer
than those that stay, so texts seldom need to move.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelgraph.llm import mixing, packing, pii, quality, simhash
from reelgraph.settings import apply_recommended, stored


def _of(docs: DataFrame, ids: DataFrame, how: str) -> DataFrame:
    return docs.join(ids, docs["doc_id"].eqNullSafe(ids["id"]), how)


def _kept(docs: DataFrame, verdicts: DataFrame, kept: Column) -> DataFrame:
    """``docs`` without the ids for which no verdict says ``kept``."""
    gone = stored(verdicts.groupBy(F.col("doc_id").alias("id")).agg(F.max(kept).alias("kept"))
                  .where(~F.col("kept")).select("id"), "rejected_ids")
    return _of(docs, gone, "left_anti")


def _without_repeats(docs: DataFrame) -> DataFrame:
    """One of the rows that are equal in doc_id and text."""
    repeated = stored(docs.groupBy(F.col("doc_id").alias("id")).count().where("count > 1")
                      .select("id"), "repeated_ids")
    row = F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row")
    once = (_of(docs, repeated, "left_semi")
            .select(row, F.col("doc_id").alias("id"), F.xxhash64("text").alias("text"))
            .dropDuplicates(["id", "text"]).select("row.*"))
    return _of(docs, repeated, "left_anti").unionByName(once)


def reject_poor_documents(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    return _kept(docs, quality.judge(docs), F.col("kept"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep the document with the smallest id of each group, and one of equal rows."""
    first = F.col("doc_id").eqNullSafe(F.col("component_id"))
    return _without_repeats(_kept(docs, simhash.near_duplicates(docs), first))


def sanitise_personal_data(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    clean = pii.sanitise(docs)
    if "n_chars" in docs.columns:
        clean = clean.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return clean


def mix_sources(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    return mixing.mix(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    return packing.pack(docs)


STAGES = [
    ("quality rules", reject_poor_documents),
    ("near duplicates", drop_near_duplicates),
    ("personal data", sanitise_personal_data),
    ("source mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages over the documents under ``root``."""
    apply_recommended(spark)
    docs = spark.read.parquet(f"{root.rstrip('/')}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, root), name.replace(" ", "_"))
    return docs

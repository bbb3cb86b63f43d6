"""Streaming jobs over metadata feed files.

The feed arrives as files in a folder.  A micro-batch takes all files that are
new, or at most ``files_per_batch`` of them, oldest first.  Within a batch the
order of records comes from ``received_at``, never from files, so a batch may
hold any number of deliveries; across batches a delivery must not come before
an older one.  Every job keeps its progress in a checkpoint folder, so a
stopped job resumes where it stopped.

The jobs use ``foreachBatch``: each batch's outputs are written under its batch
id and stand when the batch is replayed after a restart, so it is applied once.
State carried between batches (the records passed on, the event-time maximum,
open hourly windows, the winning record per key) is itself a table written
under the batch id, read back by the next batch.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.numerals import trimmed
from ..operators.sequence import max_before
from ..plans import feed as feedplan
from ..plans import leaderboards
from ..sources.snapshots import (complete_paths, read_latest, read_version, versions,
                                 write_version)
from ..sources.tables import FEED_SCHEMA, Graph

LATE_AFTER = dt.timedelta(hours=24)


def feed_stream(spark: SparkSession, source_dir: str,
                files_per_batch: int | None = None) -> DataFrame:
    """The feed files under ``source_dir`` as a stream, oldest file first."""
    reader = spark.readStream.schema(FEED_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(source_dir)


def _run(writer, checkpoint_dir: str, until_done: bool):
    writer = writer.option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if until_done else writer
    query = writer.start()
    if until_done:
        query.awaitTermination()
        if query.exception() is not None:
            raise RuntimeError(str(query.exception()))
    return query


def _previous(spark, path: str, batch_id: int, schema=None):
    """The latest complete version of a state table written before ``batch_id``."""
    have = [v for v in versions(spark, path) if v < batch_id]
    if not have:
        return None
    return read_version(spark, path, have[-1], schema)


# Record de-duplication ----------------------------------------------------

def dedupe_records(spark: SparkSession, source_dir: str, out_dir: str,
                   checkpoint_dir: str, until_done: bool = True,
                   files_per_batch: int | None = None):
    """Pass on each (file_name, line_no) once: its earliest delivery's record.

    The records already passed on are the job's state; a batch reads only
    their two key columns.
    """
    keys = ["file_name", "line_no"]

    def batch(df: DataFrame, batch_id: int):
        first = feedplan.first_deliveries(df)
        earlier = complete_paths(df.sparkSession, out_dir, before=batch_id)
        if earlier:
            seen = df.sparkSession.read.schema(FEED_SCHEMA).parquet(*earlier).select(*keys)
            first = first.join(seen, keys, "left_anti").select(*df.columns)
        write_version(first, out_dir, batch_id)

    writer = feed_stream(spark, source_dir, files_per_batch).writeStream.foreachBatch(batch)
    return _run(writer, checkpoint_dir, until_done)


def read_deduped_records(spark: SparkSession, out_dir: str) -> DataFrame:
    return _union_versions(spark, out_dir)


# Delivery audit -----------------------------------------------------------

def audit_deliveries(spark: SparkSession, source_dir: str, out_dir: str,
                     checkpoint_dir: str, until_done: bool = True,
                     files_per_batch: int | None = None):
    """Per delivery: records, rejected records, and whether it is a re-delivery."""
    names_dir = f"{out_dir}/_names"
    audit_dir = f"{out_dir}/audit"

    def batch(df: DataFrame, batch_id: int):
        s = df.sparkSession
        per = (feedplan.validate(df).groupBy("file_name", "received_at").agg(
            F.count(F.lit(1)).alias("records"), F.count("reason").alias("rejected")))
        seen = _previous(s, names_dir, batch_id)
        first_here = df.groupBy("file_name").agg(F.min("received_at").alias("_first"))
        if seen is not None:
            first_here = (first_here.join(seen, "file_name", "left")
                          .select("file_name", F.least("_first", "_seen").alias("_first")))
        out = (per.join(first_here, "file_name")
               .select("file_name", "received_at", "records", "rejected",
                       (F.col("received_at") > F.col("_first")).alias("redelivery")))
        write_version(out, audit_dir, batch_id)
        names = first_here.withColumnRenamed("_first", "_seen")
        if seen is not None:
            names = (seen.unionByName(names).groupBy("file_name")
                     .agg(F.min("_seen").alias("_seen")))
        write_version(names, names_dir, batch_id)

    writer = feed_stream(spark, source_dir, files_per_batch).writeStream.foreachBatch(batch)
    return _run(writer, checkpoint_dir, until_done)


def read_delivery_audit(spark: SparkSession, out_dir: str) -> DataFrame:
    return _union_versions(spark, f"{out_dir}/audit")


def _union_versions(spark, path):
    have = complete_paths(spark, path)
    return spark.read.parquet(*have) if have else None


# Hourly counts with late-record side output ----------------------------------

def hourly_counts(spark: SparkSession, source_dir: str, out_dir: str,
                  checkpoint_dir: str, until_done: bool = True,
                  files_per_batch: int | None = None):
    """Hourly change counts by event time, dropping records over a day late.

    The watermark of a record is the greatest change time among records
    received strictly earlier, minus 24 hours; a record whose change time is
    before it is late and goes to the late-records output instead.  Partial
    counts per (hour, key) are kept as state until the watermark passes the
    hour's end; the hour's final counts are then emitted.  A batch may hold
    several deliveries: each gets the watermark from those received before it.
    """
    wm_dir, open_dir = f"{out_dir}/_max_event", f"{out_dir}/_open"
    late_dir, hourly_dir = f"{out_dir}/late", f"{out_dir}/hourly"

    def batch(df: DataFrame, batch_id: int):
        s = df.sparkSession
        prev = _previous(s, wm_dir, batch_id)
        prev_max = prev.first()["m"] if prev is not None else None
        newest = df.agg(F.max("changed_at")).first()[0]
        running = max((m for m in (prev_max, newest) if m is not None), default=None)
        before = F.greatest("_before", F.lit(prev_max).cast("timestamp"))
        rows = (max_before(df.where(F.col("changed_at").isNotNull()),
                           "received_at", "changed_at", "_before")
                .withColumn("watermark", before - F.lit(LATE_AFTER)).drop("_before"))
        late = F.col("changed_at") < F.col("watermark")
        write_version(rows.where(late).select(
            "file_name", "line_no", "received_at", "changed_at", "watermark"),
            late_dir, batch_id)
        key = trimmed("imdb_id")
        partial = (rows.where(~F.coalesce(late, F.lit(False)))
                   .groupBy(F.window("changed_at", "1 hour").start.alias("window_start"),
                            F.when(key != "", key).alias("key"))
                   .agg(F.count(F.lit(1)).alias("records")))
        state = _previous(s, open_dir, batch_id)
        if state is not None:
            partial = (state.unionByName(partial).groupBy("window_start", "key")
                       .agg(F.sum("records").alias("records")))
        new_mark = running - LATE_AFTER if running is not None else None
        if new_mark is not None:
            closes = (F.col("window_start") + F.expr("INTERVAL 1 HOUR")
                      <= F.lit(new_mark))
        else:
            closes = F.lit(False)
        partial = partial.checkpoint()
        write_version(_window_counts(partial.where(closes)), hourly_dir, batch_id)
        write_version(partial.where(~closes), open_dir, batch_id)
        write_version(s.createDataFrame([(running,)], "m timestamp"), wm_dir, batch_id)

    writer = feed_stream(spark, source_dir, files_per_batch).writeStream.foreachBatch(batch)
    return _run(writer, checkpoint_dir, until_done)


def _window_counts(partial: DataFrame) -> DataFrame:
    return partial.groupBy("window_start").agg(
        F.sum("records").cast("bigint").alias("records"),
        F.count("key").alias("films"))


def read_hourly_counts(spark: SparkSession, out_dir: str,
                       include_open: bool = True) -> DataFrame:
    """Emitted hourly counts, plus (by default) the still-open hours so far."""
    emitted = _union_versions(spark, f"{out_dir}/hourly")
    if include_open:
        have = versions(spark, f"{out_dir}/_open")
        if have:
            open_now = _window_counts(
                read_version(spark, f"{out_dir}/_open", have[-1]))
            emitted = open_now if emitted is None else emitted.unionByName(open_now)
    return emitted


def read_late_records(spark: SparkSession, out_dir: str) -> DataFrame:
    return _union_versions(spark, f"{out_dir}/late")


# Continuous upsert and leaderboard -------------------------------------------

def upsert_stream(spark: SparkSession, source_dir: str, base_table: DataFrame,
                  out_dir: str, checkpoint_dir: str, until_done: bool = True,
                  graph: Graph | None = None, files_per_batch: int | None = None):
    """Merge valid records into the metadata table as they arrive.

    Only the winning record per changed key is stored, as state; the metadata
    table itself is merged with it when read (``read_upserted_table``).  Given
    a graph, each batch publishes the popularity top ten as a new version of
    ``out_dir/leaderboard``.  Invalid records go to ``out_dir/quarantine``.
    A late record older than the applied one loses and changes nothing.
    """
    winners_dir = f"{out_dir}/_winners"

    def batch(df: DataFrame, batch_id: int):
        s = df.sparkSession
        write_version(feedplan.quarantine(df), f"{out_dir}/quarantine", batch_id)
        accepted = feedplan.accepted_records(df)
        prev = _previous(s, winners_dir, batch_id)
        if prev is not None:
            accepted = prev.unionByName(accepted)
        write_version(feedplan.latest_per_key(accepted), winners_dir, batch_id)
        if graph is not None:
            merged = feedplan.merge_winners(base_table, read_version(s, winners_dir, batch_id))
            write_version(leaderboards.top_actors_by_popularity(graph, merged),
                          f"{out_dir}/leaderboard", batch_id)

    writer = feed_stream(spark, source_dir, files_per_batch).writeStream.foreachBatch(batch)
    return _run(writer, checkpoint_dir, until_done)


def read_upserted_table(spark: SparkSession, base_table: DataFrame, out_dir: str) -> DataFrame:
    """``base_table`` with the changes stored under ``out_dir`` merged in."""
    return feedplan.merge_winners(base_table, read_latest(spark, f"{out_dir}/_winners"))


def read_leaderboard(spark: SparkSession, out_dir: str) -> DataFrame:
    return read_latest(spark, f"{out_dir}/leaderboard")

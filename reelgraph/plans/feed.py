"""The incoming metadata feed: typing, validation, de-duplication and merge.

Raw CSV records arrive as text.  ``type_records`` turns them into the
metadata table's types with strict numeral parsing; ``validate`` names the
first failed check of each record; valid records are merged into the film
metadata table so that per key the record with the latest change time wins,
whatever order files arrive in.  Merging is a deterministic function of
(table, records), so re-running it with the same records changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.keys import IMDB_KEY
from ..functions.numerals import (DECIMAL6_NUMERAL, INTEGER_NUMERAL, above,
                                  is_blank, is_negative, parse_bigint,
                                  parse_decimal6, trimmed)
from ..operators.sequence import max_before, next_within
from ..sources.tables import METADATA_SCHEMA

INTEGER_FIELDS = ("budget", "revenue", "vote_count")
DECIMAL_FIELDS = ("popularity", "vote_average")
#: Numeric fields in the order validation checks them.
CHECK_ORDER = ("budget", "revenue", "popularity", "vote_average", "vote_count")
MEASURE_FIELDS = ("budget", "revenue", "popularity", "vote_average", "vote_count")
#: Record order for "latest wins": change time, arrival, file, line.
RECENCY = ("changed_at", "received_at", "file_name", "line_no")
LATE_AFTER = "24 hours"


def typed(c: str):
    """The typed value of one numeric text field."""
    return parse_bigint(c) if c in INTEGER_FIELDS else parse_decimal6(c)


def type_records(records: DataFrame) -> DataFrame:
    """Typed metadata rows, one per record; malformed numbers become null."""
    return records.select(
        "imdb_id",
        *[typed(c).alias(c) for c in ("budget", "revenue", "popularity",
                                      "vote_average", "vote_count")],
        "overview")


def rejection_reason(record_cols=None):
    """The first failed check of a record, or null when it passes."""
    checks = [(~F.coalesce(trimmed("imdb_id").rlike(IMDB_KEY), F.lit(False)),
               "bad_key")]
    for c in CHECK_ORDER:
        shape = INTEGER_NUMERAL if c in INTEGER_FIELDS else DECIMAL6_NUMERAL
        present = ~is_blank(c)
        checks.append((present & ~trimmed(c).rlike(shape), f"bad_number:{c}"))
        out = is_negative(c)
        if c == "vote_average":
            out = out | above(c, 10)
        checks.append((present & out, f"out_of_range:{c}"))
    checks.append((F.col("changed_at").isNull(), "no_change_time"))
    expr = F.lit(None).cast("string")
    for cond, reason in reversed(checks):
        expr = F.when(cond, F.lit(reason)).otherwise(expr)
    return expr


def validate(feed: DataFrame) -> DataFrame:
    """The feed with a ``reason`` column: the first failed check, or null."""
    return feed.withColumn("reason", rejection_reason())


def quarantine(feed: DataFrame) -> DataFrame:
    """Every failing record: file_name, line_no, received_at, reason."""
    return (validate(feed).where(F.col("reason").isNotNull())
            .select("file_name", "line_no", "received_at", "reason"))


def accepted_records(feed: DataFrame) -> DataFrame:
    """Valid records, typed, keyed by the trimmed imdb_id (column ``key``)."""
    ok = validate(feed).where(F.col("reason").isNull())
    return ok.select(trimmed("imdb_id").alias("key"), *RECENCY,
                     *[typed(c).alias(c) for c in MEASURE_FIELDS], "overview")


def latest_per_key(accepted: DataFrame) -> DataFrame:
    """The winning record per key: latest (changed_at, received_at, file, line).

    A max over a struct, so the choice aggregates partially on the map side
    and a film updated very often never reaches one task whole.
    """
    rec = F.struct(*RECENCY, *MEASURE_FIELDS, "overview")
    return (accepted.groupBy("key").agg(F.max(rec).alias("w"))
            .select("key", *[F.col(f"w.{c}").alias(c)
                             for c in (*RECENCY, *MEASURE_FIELDS, "overview")]))


def merge_winners(meta: DataFrame, winners: DataFrame) -> DataFrame:
    """The metadata table with each winner applied to its key.

    Rows whose imdb_id equals a winner's key exactly take the winner's
    measures and overview (a null sets null) and keep title and release
    date; repeated rows stay repeated.  Keys absent from the table add one
    row with null title and release date.  Other rows are unchanged.
    """
    cols = [f.name for f in METADATA_SCHEMA.fields]
    w = winners.select(F.col("key").alias("_key"),
                       *[F.col(c).alias(f"_w_{c}") for c in (*MEASURE_FIELDS,
                                                             "overview")],
                       F.lit(True).alias("_hit"))
    joined = meta.join(w, meta["imdb_id"] == w["_key"], "left")
    replaced = [F.when(F.col("_hit"), F.col(f"_w_{c}")).otherwise(F.col(c)).alias(c)
                if c in (*MEASURE_FIELDS, "overview") else F.col(c)
                for c in cols]
    updated = joined.select(*replaced)
    known = meta.where(F.col("imdb_id").isNotNull()).select(
        F.col("imdb_id").alias("key")).distinct()
    added = winners.join(known, "key", "left_anti").select(
        F.col("key").alias("imdb_id"), F.lit(None).cast("string").alias("title"),
        F.lit(None).cast("date").alias("release_date"),
        *[F.col(c) for c in MEASURE_FIELDS], "overview")
    return updated.unionByName(added.select(*cols))


def upsert(meta: DataFrame, feed: DataFrame) -> DataFrame:
    """Merge every valid feed record into ``meta``, latest change per key."""
    return merge_winners(meta, latest_per_key(accepted_records(feed)))


def history_versions(feed: DataFrame) -> DataFrame:
    """Accepted records as stored history rows: key, change time, arrival fields."""
    return accepted_records(feed).select(
        F.col("key").alias("imdb_id"), *RECENCY, *MEASURE_FIELDS)


def history_from_versions(stored: DataFrame) -> DataFrame:
    """Validity intervals from stored history rows.

    Rows sharing a key and change time collapse to the latest arrival (then
    file, line); valid_to is the key's next change time, null for the latest.
    """
    rec = F.struct("received_at", "file_name", "line_no", *MEASURE_FIELDS)
    versions = (stored.groupBy("imdb_id", "changed_at").agg(F.max(rec).alias("r"))
                .select("imdb_id", F.col("changed_at").alias("valid_from"),
                        *[F.col(f"r.{c}").alias(c) for c in MEASURE_FIELDS]))
    with_next = next_within(versions, ["imdb_id"], "valid_from", "valid_to")
    return with_next.select("imdb_id", "valid_from", "valid_to",
                            F.col("valid_to").isNull().alias("is_current"),
                            "budget", "revenue", "popularity", "vote_average",
                            "vote_count")


def change_history(feed: DataFrame) -> DataFrame:
    """One row per key and distinct change time, with its validity interval."""
    return history_from_versions(history_versions(feed))


def first_deliveries(feed: DataFrame) -> DataFrame:
    """One row per (file_name, line_no): the earliest delivery, as stored."""
    rest = [c for c in feed.columns if c not in ("file_name", "line_no", "received_at")]
    first = F.min(F.struct("received_at", *rest))
    return (feed.groupBy("file_name", "line_no").agg(first.alias("f"))
            .select("file_name", "line_no", "f.received_at",
                    *[F.col(f"f.{c}") for c in rest])
            .select(*feed.columns))


def delivery_audit(feed: DataFrame) -> DataFrame:
    """Per delivery (file_name, received_at): records, rejected, redelivery."""
    per = (validate(feed).groupBy("file_name", "received_at").agg(
        F.count(F.lit(1)).alias("records"),
        F.count("reason").alias("rejected")))
    first = feed.groupBy("file_name").agg(F.min("received_at").alias("_first"))
    return (per.join(first, "file_name")
            .select("file_name", "received_at", "records", "rejected",
                    (F.col("received_at") > F.col("_first")).alias("redelivery")))


def with_watermark(feed: DataFrame) -> DataFrame:
    """Each record with its watermark: the greatest change time among records
    received strictly earlier, minus 24 hours (null for the first arrivals)."""
    wm = max_before(feed, "received_at", "changed_at", "_max_prev")
    return wm.withColumn("watermark",
                         F.col("_max_prev") - F.expr(f"INTERVAL {LATE_AFTER}")
                         ).drop("_max_prev")


def late_records(feed: DataFrame) -> DataFrame:
    """Records whose change time is before their watermark."""
    wm = with_watermark(feed)
    return (wm.where(F.col("changed_at") < F.col("watermark"))
            .select("file_name", "line_no", "received_at", "changed_at", "watermark"))


def hourly_change_counts(kept: DataFrame) -> DataFrame:
    """Per hour of change time: records and distinct non-empty trimmed keys."""
    key = trimmed("imdb_id")
    return (kept.groupBy(F.window("changed_at", "1 hour").start.alias("window_start"))
            .agg(F.count(F.lit(1)).alias("records"),
                 F.count_distinct(F.when(key != "", key)).alias("films")))


def hourly_counts_on_time(feed: DataFrame) -> DataFrame:
    """Hourly counts over records with a change time that are not late."""
    wm = with_watermark(feed.where(F.col("changed_at").isNotNull()))
    kept = wm.where(F.col("watermark").isNull()
                    | (F.col("changed_at") >= F.col("watermark")))
    return hourly_change_counts(kept)


_SQL_TRIM = "trim({c})"


def _sql_checks():
    def t(c):
        return _SQL_TRIM.format(c=c)
    parts = [f"WHEN NOT coalesce(regexp_full_match({t('imdb_id')}, 'tt[0-9]{{7,8}}'), false) "
             "THEN 'bad_key'"]
    for c in CHECK_ORDER:
        shape = "[+-]?[0-9]+(\\.0+)?" if c in INTEGER_FIELDS else "[+-]?[0-9]+(\\.[0-9]{1,6})?"
        present = f"coalesce({t(c)}, '') <> ''"
        neg = (f"(starts_with({t(c)}, '-') AND NOT regexp_full_match({t(c)}, "
               f"'[+-]?0+(\\.0+)?'))")
        out = neg
        if c == "vote_average":
            out = (f"({neg} OR (NOT {neg} AND "
                   f"coalesce(TRY_CAST({t(c)} AS DECIMAL(38,6)) > 10, true)))")
        parts.append(f"WHEN {present} AND NOT regexp_full_match({t(c)}, '{shape}') "
                     f"THEN 'bad_number:{c}'")
        parts.append(f"WHEN {present} AND {out} THEN 'out_of_range:{c}'")
    parts.append("WHEN changed_at IS NULL THEN 'no_change_time'")
    return "CASE " + " ".join(parts) + " END"


def _sql_typed(c):
    t = _SQL_TRIM.format(c=c)
    if c in INTEGER_FIELDS:
        return (f"CASE WHEN regexp_full_match({t}, '[+-]?[0-9]+(\\.0+)?') THEN "
                f"TRY_CAST(regexp_extract({t}, '^([+-]?[0-9]+)', 1) AS BIGINT) END")
    return (f"CASE WHEN regexp_full_match({t}, '[+-]?[0-9]+(\\.[0-9]{{1,6}})?') THEN "
            f"TRY_CAST({t} AS DECIMAL(18,6)) END")


REJECTION_REASON_SQL = _sql_checks()

LOAD_METADATA_CSV_SQL = f"""
SELECT imdb_id, {_sql_typed('budget')} AS budget, {_sql_typed('revenue')} AS revenue,
       {_sql_typed('popularity')} AS popularity,
       {_sql_typed('vote_average')} AS vote_average,
       {_sql_typed('vote_count')} AS vote_count, overview
FROM metadata_feed
"""

VALIDATE_METADATA_FEED_SQL = f"""
SELECT file_name, line_no, received_at, reason FROM (
  SELECT *, {REJECTION_REASON_SQL} AS reason FROM metadata_feed) WHERE reason IS NOT NULL
"""

ACCEPTED_SQL = f"""
SELECT {_SQL_TRIM.format(c='imdb_id')} AS key, changed_at, received_at, file_name, line_no,
       {_sql_typed('budget')} AS budget, {_sql_typed('revenue')} AS revenue,
       {_sql_typed('popularity')} AS popularity,
       {_sql_typed('vote_average')} AS vote_average,
       {_sql_typed('vote_count')} AS vote_count, overview
FROM metadata_feed WHERE ({REJECTION_REASON_SQL}) IS NULL
"""

UPSERT_METADATA_FEED_SQL = f"""
WITH a AS ({ACCEPTED_SQL}),
w AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY key ORDER BY changed_at DESC,
        received_at DESC, file_name DESC, line_no DESC) AS rn FROM a) WHERE rn = 1)
SELECT m.imdb_id, m.title, m.release_date,
       CASE WHEN w.key IS NULL THEN m.vote_average ELSE w.vote_average END AS vote_average,
       CASE WHEN w.key IS NULL THEN m.vote_count ELSE w.vote_count END AS vote_count,
       CASE WHEN w.key IS NULL THEN m.revenue ELSE w.revenue END AS revenue,
       CASE WHEN w.key IS NULL THEN m.budget ELSE w.budget END AS budget,
       CASE WHEN w.key IS NULL THEN m.popularity ELSE w.popularity END AS popularity,
       CASE WHEN w.key IS NULL THEN m.overview ELSE w.overview END AS overview
FROM movie_metadata m LEFT JOIN w ON w.key = m.imdb_id
UNION ALL
SELECT key, NULL, NULL, vote_average, vote_count, revenue, budget, popularity, overview
FROM w WHERE NOT EXISTS (SELECT 1 FROM movie_metadata m WHERE m.imdb_id = w.key)
"""

METADATA_CHANGE_HISTORY_SQL = f"""
WITH a AS ({ACCEPTED_SQL}),
v AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY key, changed_at
        ORDER BY received_at DESC, file_name DESC, line_no DESC) AS rn FROM a) WHERE rn = 1),
h AS (SELECT key AS imdb_id, changed_at AS valid_from,
             lead(changed_at) OVER (PARTITION BY key ORDER BY changed_at) AS valid_to,
             budget, revenue, popularity, vote_average, vote_count FROM v)
SELECT imdb_id, valid_from, valid_to, valid_to IS NULL AS is_current,
       budget, revenue, popularity, vote_average, vote_count FROM h
"""

DEDUPE_FEED_DELIVERIES_SQL = """
SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY file_name, line_no
  ORDER BY received_at) AS rn FROM metadata_feed) WHERE rn = 1
"""

STREAM_FILE_ARRIVALS_SQL = f"""
WITH v AS (SELECT *, {REJECTION_REASON_SQL} AS reason FROM metadata_feed)
SELECT file_name, received_at, count(*) AS records, count(reason) AS rejected,
       received_at > (SELECT min(received_at) FROM metadata_feed f
                      WHERE f.file_name = v.file_name) AS redelivery
FROM v GROUP BY file_name, received_at
"""

_WATERMARKED_SQL = """
WITH d AS (SELECT received_at, max(changed_at) AS m FROM metadata_feed GROUP BY received_at),
p AS (SELECT received_at, max(m) OVER (ORDER BY received_at
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - INTERVAL 24 HOURS AS watermark
      FROM d)
SELECT f.*, p.watermark FROM metadata_feed f JOIN p USING (received_at)
"""

STREAM_LATE_FEED_ROWS_SQL = f"""
SELECT file_name, line_no, received_at, changed_at, watermark FROM ({_WATERMARKED_SQL})
WHERE changed_at IS NOT NULL AND changed_at < watermark
"""

STREAM_FEED_HOURLY_COUNTS_SQL = f"""
WITH k AS (SELECT * FROM ({_WATERMARKED_SQL})
           WHERE changed_at IS NOT NULL AND (watermark IS NULL OR changed_at >= watermark))
SELECT time_bucket(INTERVAL 1 HOUR, changed_at) AS window_start, count(*) AS records,
       count(DISTINCT CASE WHEN {_SQL_TRIM.format(c='imdb_id')} <> ''
             THEN {_SQL_TRIM.format(c='imdb_id')} END) AS films
FROM k GROUP BY 1
"""

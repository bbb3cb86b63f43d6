"""Strict numeral typing, validation order, CSV reading and merge rules.

All feed records here are made up for the tests.
"""

import datetime as dt
import os
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from reelgraph.functions.numerals import parse_bigint, parse_decimal6
from reelgraph.plans import feed
from reelgraph.sources.feed_csv import (read_csv_by_header, read_metadata_csv,
                                       write_metadata_csv)
from reelgraph.sources.tables import FEED_SCHEMA, METADATA_SCHEMA


@pytest.mark.parametrize("text,as_int,as_dec", [
    ("12", 12, Decimal("12")), ("  12 ", 12, Decimal("12")), ("+7", 7, Decimal("7")),
    ("-3", -3, Decimal("-3")), ("12.0", 12, Decimal("12")), ("12.5", None, Decimal("12.5")),
    ("1.1234567", None, None), ("1,200,000", None, None), ("1e7", None, None),
    ("NaN", None, None), ("7,5", None, None), ("oops", None, None), ("n/a", None, None),
    ("", None, None), (None, None, None), (".5", None, None), ("5.", None, None),
    ("99999999999999999999", None, None), ("0.000001", None, Decimal("0.000001")),
])
def test_numerals(spark, text, as_int, as_dec):
    row = (spark.createDataFrame([(text,)], "t string")
           .select(parse_bigint("t").alias("i"), parse_decimal6("t").alias("d")).first())
    assert row["i"] == as_int
    assert row["d"] == as_dec


def _feed(spark, rows):
    base = dt.datetime(2026, 3, 1, 12, 0, 0)
    full = []
    for i, r in enumerate(rows):
        rec = dict(file_name="f.csv", line_no=i + 1, received_at=base,
                   changed_at=base, imdb_id="tt0000001", budget="1", revenue="2",
                   popularity="0.5", vote_average="7.0", vote_count="3", overview="x")
        rec.update(r)
        full.append(tuple(rec[f.name] for f in FEED_SCHEMA.fields))
    return spark.createDataFrame(full, FEED_SCHEMA)


def test_first_failed_check_names_the_reason(spark):
    rows = [{}, {"imdb_id": " tt1234567 "}, {"imdb_id": "TT1234567"},
            {"imdb_id": None}, {"budget": "oops", "revenue": "-1"},
            {"budget": "-5"}, {"vote_average": "10.5"}, {"vote_average": "10"},
            {"vote_count": "3.5"}, {"changed_at": None}, {"budget": "  "},
            {"popularity": "-0.0"}]
    got = [r["reason"] for r in feed.validate(_feed(spark, rows)).orderBy("line_no").collect()]
    assert got == [None, None, "bad_key", "bad_key", "bad_number:budget",
                   "out_of_range:budget", "out_of_range:vote_average", None,
                   "bad_number:vote_count", "no_change_time", None, None]


def test_latest_change_wins_and_rerun_is_a_no_op(spark):
    t0 = dt.datetime(2026, 3, 1)
    rows = [{"imdb_id": "tt0000001", "budget": "10", "changed_at": t0},
            {"imdb_id": "tt0000001", "budget": "30", "changed_at": t0 + dt.timedelta(1)},
            {"imdb_id": "tt0000001", "budget": "20", "changed_at": t0,
             "received_at": t0 + dt.timedelta(5)},
            {"imdb_id": "tt0000002", "budget": "oops"},
            {"imdb_id": "tt0000003", "budget": "7"}]
    records = _feed(spark, rows)
    meta = spark.createDataFrame(
        [("tt0000001", "A", None, None, None, None, 1, None, None),
         ("tt0000001", "A", None, None, None, None, 1, None, None),
         ("tt0000002", "B", None, None, None, None, 2, None, None),
         (None, "C", None, None, None, None, 3, None, None)], METADATA_SCHEMA)
    once = feed.upsert(meta, records)
    got = sorted((r["imdb_id"] or "", r["title"], r["budget"]) for r in once.collect())
    assert got == [("", "C", 3), ("tt0000001", "A", 30), ("tt0000001", "A", 30),
                   ("tt0000002", "B", 2), ("tt0000003", None, 7)]
    twice = feed.upsert(once, records)
    assert sorted(map(tuple, twice.collect()), key=str) == sorted(map(tuple, once.collect()), key=str)


CSV_TEXT = (
    'budget,imdb_id,overview,popularity,revenue,vote_average\n'
    '40,tt1,"two\nlines, ""quoted""",10.0,100.0,8.0\n'
    'oops,tt2,plain,5.0,300,6.0\n'
    '30,tt8,short\n')


def test_csv_reader_keeps_quoted_line_breaks(spark, tmp_path):
    # A made-up CSV drop with a quoted newline, doubled quotes, a malformed
    # number and a short row.
    path = tmp_path / "drop.csv"
    path.write_text(CSV_TEXT, encoding="utf-8")
    raw = read_metadata_csv(spark, str(path))
    typed = feed.type_records(raw).orderBy("imdb_id").collect()
    assert len(typed) == 3
    assert typed[0]["overview"] == 'two\nlines, "quoted"'
    assert (typed[0]["budget"], typed[0]["revenue"], typed[0]["vote_average"]) == (
        40, 100, Decimal("8"))
    assert typed[1]["budget"] is None and typed[1]["revenue"] == 300
    assert typed[2]["popularity"] is None and typed[2]["budget"] == 30


def test_csv_round_trip_of_feed_records(spark, tmp_path):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    records = spark.read.parquet(os.path.join(root, "metadata_feed.parquet"))
    out = str(tmp_path / "csv")
    write_metadata_csv(records, out)
    back = read_metadata_csv(spark, out).drop("file_name")
    cols = back.columns
    want = sorted((tuple(r) for r in records.select(*cols).collect()), key=str)
    got = sorted((tuple(r) for r in back.collect()), key=str)
    # CSV has no null/empty distinction for text fields; compare with both as ''.
    norm = lambda rows: [tuple("" if v is None else v for v in r) for r in rows]
    assert sorted(norm(got), key=str) == sorted(norm(want), key=str)


def test_dedupe_keeps_the_first_delivery(spark):
    t0 = dt.datetime(2026, 3, 1)
    rows = [{"received_at": t0 + dt.timedelta(2), "budget": "2"},
            {"received_at": t0, "budget": "1"},
            {"received_at": t0, "budget": "1"}]
    f = _feed(spark, rows).withColumn("line_no", F.lit(1).cast("bigint"))
    got = feed.first_deliveries(f).collect()
    assert len(got) == 1 and got[0]["budget"] == "1"


def test_versioned_writes_never_delete(spark, tmp_path):
    from reelgraph.sources.snapshots import read_latest, versions, write_version
    table = str(tmp_path / "t")
    one = spark.createDataFrame([(1,)], "x int")
    two = spark.createDataFrame([(2,)], "x int")
    assert write_version(one, table) == 0
    assert write_version(two, table) == 1
    # A replayed write of a complete version keeps what is there.
    assert write_version(one, table, 1) == 1
    assert [r.x for r in read_latest(spark, table).collect()] == [2]
    # An interrupted attempt (no _SUCCESS marker) is kept and written beside.
    os.makedirs(os.path.join(table, "version=2"))
    assert versions(spark, table) == [0, 1]
    assert write_version(one, table, 2) == 2
    assert [r.x for r in read_latest(spark, table).collect()] == [1]
    assert os.path.isdir(os.path.join(table, "version=2"))


def test_each_csv_file_is_read_by_its_own_header(spark, tmp_path):
    # Made-up files: other orders, a missing and an unknown column, a byte order mark.
    long = "plot " * 100_000
    (tmp_path / "a.csv").write_text('imdb_id,overview,budget\ntt1,"one, ""two""\nthree",5\n')
    (tmp_path / "b.csv").write_bytes(
        b'\xef\xbb\xbfbudget,extra,imdb_id\r\n7,x,tt2\r\n\r\n8,y\r\n"",z,tt3,more\r\n')
    (tmp_path / "c.csv").write_text(f"overview,imdb_id\n{long},tt4")
    (tmp_path / "d.csv").write_text("")
    rows = read_csv_by_header(spark, str(tmp_path), ["imdb_id", "budget", "overview"]).collect()
    assert sorted(map(tuple, rows), key=str) == sorted([
        ("tt1", "5", 'one, "two"\nthree'), ("tt2", "7", None), (None, "8", None),
        ("tt3", "", None), ("tt4", None, long)], key=str)

"""Streaming jobs stopped part-way and restarted give the batch answers."""

import os
import time

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from reelgraph.plans import feed as feedplan
from reelgraph.plans import leaderboards
from reelgraph.sources.tables import read_feed, read_graph, read_metadata
from reelgraph.streaming import feed_stream as fs

from .compare import assert_same_bag, rows_of_spark
from .conftest import data_root

ROOT = "odd"


def _deliveries(root):
    table = pq.read_table(os.path.join(root, "metadata_feed.parquet"))
    arrivals = sorted(set(table.column("received_at").to_pylist()))
    return [table.filter(pc.equal(table.column("received_at"), at)) for at in arrivals]


def _drop(parts, source, start):
    """Write delivery files ``start..`` with increasing modification times."""
    os.makedirs(source, exist_ok=True)
    base = time.time() - 10_000
    for i, part in enumerate(parts):
        path = os.path.join(source, f"delivery-{start + i:06d}.parquet")
        pq.write_table(part, path)
        os.utime(path, (base + start + i, base + start + i))


@pytest.fixture(scope="module")
def root():
    return os.path.join(data_root(), ROOT)


def _two_runs(run_job, root, tmp_path):
    parts = _deliveries(root)
    half = len(parts) // 2
    source = str(tmp_path / "incoming")
    _drop(parts[:half], source, 0)
    run_job(source)
    _drop(parts[half:], source, half)
    run_job(source)


@pytest.mark.parametrize("per_batch", [1, None])
def test_dedupe_survives_restart(spark, root, tmp_path, per_batch):
    out, ckpt = str(tmp_path / "records"), str(tmp_path / "ckpt")
    _two_runs(lambda src: fs.dedupe_records(spark, src, out, ckpt,
                                            files_per_batch=per_batch), root, tmp_path)
    got = fs.read_deduped_records(spark, out)
    want = feedplan.first_deliveries(read_feed(spark, root))
    assert_same_bag(rows_of_spark(got), rows_of_spark(want))


@pytest.mark.parametrize("per_batch", [3, None])
def test_hourly_counts_and_late_rows_survive_restart(spark, root, tmp_path, per_batch):
    out, ckpt = str(tmp_path / "hourly"), str(tmp_path / "ckpt")

    _two_runs(lambda src: fs.hourly_counts(spark, src, out, ckpt,
                                           files_per_batch=per_batch), root, tmp_path)
    f = read_feed(spark, root)
    assert_same_bag(rows_of_spark(fs.read_hourly_counts(spark, out)),
                    rows_of_spark(feedplan.hourly_counts_on_time(f)))
    assert_same_bag(rows_of_spark(fs.read_late_records(spark, out)),
                    rows_of_spark(feedplan.late_records(f)))


def test_delivery_audit_survives_restart(spark, root, tmp_path):
    out, ckpt = str(tmp_path / "audit"), str(tmp_path / "ckpt")
    _two_runs(lambda src: fs.audit_deliveries(spark, src, out, ckpt), root, tmp_path)
    assert_same_bag(rows_of_spark(fs.read_delivery_audit(spark, out)),
                    rows_of_spark(feedplan.delivery_audit(read_feed(spark, root))))


def test_upsert_and_leaderboard_survive_restart(spark, root, tmp_path):
    out, ckpt = str(tmp_path / "upsert"), str(tmp_path / "ckpt")
    meta, g = read_metadata(spark, root), read_graph(spark, root)
    _two_runs(lambda src: fs.upsert_stream(spark, src, meta, out, ckpt, graph=g),
              root, tmp_path)
    merged = feedplan.upsert(meta, read_feed(spark, root))
    assert_same_bag(rows_of_spark(fs.read_upserted_table(spark, meta, out)),
                    rows_of_spark(merged))
    assert_same_bag(rows_of_spark(fs.read_leaderboard(spark, out)),
                    rows_of_spark(leaderboards.top_actors_by_popularity(g, merged)))

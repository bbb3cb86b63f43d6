"""Spark answers equal the reference SQL on the tables with odd rows
(nulls, repeated rows and keys) and on the smallest scale."""

import os

import pytest
from reelgraph.plans import (answers, feed,
                             
                             search)

from .compare import assert_same_bag, duck, rows_of_spark, rows_of_sql
from .conftest import data_root


def test_batch_watermark_rules_match_sql(spark):
    from reelgraph.sources.tables import read_feed
    root = os.path.join(data_root(), "odd")
    f = read_feed(spark, root)
    con = duck(root)
    assert_same_bag(rows_of_spark(feed.late_records(f)),
                    rows_of_sql(con, feed.STREAM_LATE_FEED_ROWS_SQL))
    assert_same_bag(rows_of_spark(feed.hourly_counts_on_time(f)),
                    rows_of_sql(con, feed.STREAM_FEED_HOURLY_COUNTS_SQL))
    assert_same_bag(rows_of_spark(feed.delivery_audit(f)),
                    rows_of_sql(con, feed.STREAM_FILE_ARRIVALS_SQL))

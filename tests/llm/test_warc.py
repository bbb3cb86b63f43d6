"""Archives read back are the pages that were written."""

import base64
import hashlib

import pytest

from reelgraph.llm import warc
from reelgraph.settings import work_dir

from .odd_rows import empty

PAGES = [
    (1, "http://a.example/x", "<p>same</p>"), (2, None, "<p>same</p>"),
    (9, "http://b.example/\r\nWARC-Type: evil", "<p>same</p>"), (3, "u", None), (4, "u", ""),
    (5, "u", "payload with\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n inside"),
    (6, "é", "ü\U0001f600" * 50000), (7, "u", "only once\r\n\r\n"), (7, "u", "id used twice"),
    (8, "u", "ends with a line break\r\n"), (10, "u", "\r\n"), (11, "u", "one more\r\n\r\n\r\n"),
    (None, "u", "<p>same</p>"), (None, "u", "no id"),
]


def _digest(text):
    return base64.b32encode(hashlib.sha1((text or "").encode()).digest()).decode()


@pytest.mark.parametrize("records_per_file", [1, 2, 100])
def test_round_trip(spark, records_per_file, monkeypatch):
    monkeypatch.setattr(warc, "BATCH_BYTES", 1000)
    df = spark.createDataFrame(PAGES, "record_id bigint, uri string, payload string")
    path = work_dir(spark, "archives")
    warc.write_archives(warc.resolve_revisits(df.coalesce(2).selectExpr("*", "1 AS refers_to")), path,
                        records_per_file=records_per_file)
    rows = warc.read_archives(spark, path, with_payload=True).collect()
    originals = {_digest("<p>same</p>"): "9", _digest(""): "4"}
    want = []
    for i, _, text in PAGES:
        first = originals.get(_digest(text), str(i))
        repeat = first != str(i)
        want.append((None if i is None else str(i), _digest(text), len((text or "").encode()),
                     "revisit" if repeat and _digest(text) in originals else "response",
                     first if repeat and _digest(text) in originals else None))
    got = [(r.record_id, r.payload_digest, r.payload_bytes, r.record_type, r.refers_to)
           for r in rows]
    assert sorted(got, key=str) == sorted(want, key=str)
    texts = {_digest(t): (t or "").encode() for _, _, t in PAGES}
    for r in rows:
        assert (r.payload is None) == (r.record_type == "revisit")
        assert r.payload is None or bytes(r.payload) == texts[r.payload_digest]


def test_small_payloads_stay_and_nothing(spark):
    df = spark.createDataFrame(PAGES, "record_id bigint, uri string, payload string")
    kinds = warc.resolve_revisits(df, min_bytes=1).where("payload = ''").collect()
    assert {r.record_type for r in kinds} == {"response"}
    path = work_dir(spark, "archives")
    none = empty(spark).selectExpr("doc_id AS record_id", "text AS uri", "text AS payload")
    warc.write_archives(warc.resolve_revisits(none), path)
    assert warc.read_archives(spark, path).count() == 0


def test_wrong_lengths_are_noticed():
    head = b"WARC/1.1\r\nWARC-Record-ID: x\r\nContent-Length: "
    http = b"HTTP/1.1 200 OK\r\nContent-Length: 3"
    for length in (len(http) + 6, len(http) + 8, 1000):
        with pytest.raises(ValueError):
            list(warc.parse_records(iter([head + str(length).encode(), http, b"abc"])))
    [(headers, payload)] = warc.parse_records(
        iter([head + str(len(http) + 7).encode(), http, b"abc"]))
    assert (headers["payload-bytes"], payload) == ("3", b"abc")

"""Web archives in which equal payloads are stored once.

Only headers are shuffled to find repeats: each record's payload digest is
grouped, the record with the largest id becomes the original response and the
others turn into revisit records that point to it.  Archives are written by
Spark's text writer, one line separator (CRLF CRLF) ending each record, so a
lost task is simply written again and no half-written file is ever committed.

Edge cases: a null payload is an empty one.  A null id sorts below every other
id, so such a record is an original only if its payload is unique; repeated ids
are separate records, and all rows holding the original's id stay responses.
Very long payloads are kept whole; a task holds one record at a time.  Other columns
of the input are not read.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..settings import stored

CRLF = "\r\n"
RECORD_END = CRLF + CRLF
#: Records read back are handed on in batches of about this size.
BATCH_BYTES, BYTES_A_ROW = 16 << 20, 500
RECORD_SCHEMA = ("record_type string, record_id string, target_uri string, refers_to string, "
                 "payload_digest string, payload_bytes bigint")


def payload_digest(payload: Column) -> Column:
    """Upper-case base32 SHA-1 of a payload: 40 bits at a time, so JVM-side."""
    sha = F.sha1(payload)
    parts = [F.lpad(F.conv(F.substring(sha, 10 * i + 1, 10), 16, 32), 8, "0")
             for i in range(4)]
    return F.translate(F.concat(*parts), "0123456789ABCDEFGHIJKLMNOPQRSTUV",
                       "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def resolve_revisits(records: DataFrame, min_bytes: int = 0) -> DataFrame:
    """Tell originals from repeats among ``records(record_id, uri, payload)``.

    Adds payload_digest, payload_bytes, record_type ('response' or 'revisit')
    and refers_to (the original's id).  Payloads below ``min_bytes`` are never
    revisits.  The table of repeated digests is stored first, so Spark knows its
    size: a small one is broadcast and no payload moves at all, a large one is
    joined by a shuffle that splits frequent digests.
    """
    r = records.select(
        "record_id", "uri", F.coalesce("payload", F.lit("")).alias("payload"))
    r = r.select("*", payload_digest(F.col("payload")).alias("payload_digest"),
                 F.octet_length("payload").cast("bigint").alias("payload_bytes"))
    originals = stored(
        r.where(F.col("payload_bytes") >= min_bytes).groupBy("payload_digest")
        .agg(F.max("record_id").alias("_original"), F.count(F.lit(1)).alias("_copies"))
        .where((F.col("_copies") > 1) & F.col("_original").isNotNull())
        .drop("_copies"), "payload_originals")
    repeat = (F.col("_original").isNotNull() & (F.col("payload_bytes") >= min_bytes)
              & ~F.col("record_id").eqNullSafe(F.col("_original")))
    return r.join(originals, "payload_digest", "left").select(
        "record_id", "uri", "payload", "payload_digest", "payload_bytes",
        F.when(repeat, "revisit").otherwise("response").alias("record_type"),
        F.when(repeat, F.col("_original")).alias("refers_to"))


def _header_value(value: Column) -> Column:
    """Percent-encode what would end or split a header line."""
    for char, code in (("\r", "%0D"), ("\n", "%0A"), (" ", "%20")):
        value = F.replace(value, F.lit(char), F.lit(code))
    return value


def _urn(record_id: Column) -> Column:
    return F.concat(F.lit("<urn:record:"),
                    F.coalesce(_header_value(record_id.cast("string")), F.lit("")), F.lit(">"))


def write_archives(resolved: DataFrame, path: str, records_per_file: int = 5000) -> None:
    """Write one WARC record per row of :func:`resolve_revisits`.

    Every record gets fresh headers.  The block is the HTTP response: its
    header always states the full payload's length, its body is left out of
    revisits.  Files are gzip streams of at most ``records_per_file`` records.
    """
    revisit = F.col("record_type") == "revisit"
    http = F.concat(F.lit(f"HTTP/1.1 200 OK{CRLF}Content-Type: text/html; charset=utf-8{CRLF}"
                          "Content-Length: "), F.col("payload_bytes"), F.lit(RECORD_END))
    block = F.concat(http, F.when(revisit, F.lit("")).otherwise(F.col("payload")))
    fields = [
        F.lit("WARC/1.1"),
        F.concat(F.lit("WARC-Type: "), F.col("record_type")),
        F.concat(F.lit("WARC-Record-ID: "), _urn(F.col("record_id"))),
        F.date_format(F.to_utc_timestamp(F.current_timestamp(), F.current_timezone()),
                      "'WARC-Date: 'yyyy-MM-dd'T'HH:mm:ss'Z'"),
        F.concat(F.lit("WARC-Target-URI: "), _header_value(F.col("uri"))),
        F.concat(F.lit("WARC-Payload-Digest: sha1:"), F.col("payload_digest")),
        F.when(revisit, F.concat(
            F.lit("WARC-Profile: http://netpreserve.org/warc/1.1/revisit/"
                  f"identical-payload-digest{CRLF}WARC-Refers-To: "),
            _urn(F.col("refers_to")))),
        F.lit("Content-Type: application/http; msgtype=response"),
        F.concat(F.lit("Content-Length: "), F.octet_length("_block")),
    ]
    (resolved.withColumn("_block", block)
     .select(F.concat(F.concat_ws(CRLF, *fields), F.lit(RECORD_END), F.col("_block")))
     .write.option("lineSep", RECORD_END).option("compression", "gzip")
     .option("maxRecordsPerFile", records_per_file).text(path))


def parse_records(pieces: Iterator[bytes]) -> Iterator[tuple[dict[str, str], bytes]]:
    """(headers, payload) of every record; lengths are checked, never guessed.

    ``pieces`` are archives in order, cut at every ``RECORD_END``, also inside payloads.
    Only the current record and piece are held.
    """
    held, end, breaks = bytearray(), RECORD_END.encode(), CRLF.encode()

    def take(size: int) -> bytes:
        while len(held) < size:
            piece = next(pieces, None)
            if piece is None:
                raise ValueError("the last record is cut short")
            held.extend(piece + end)
        taken = bytes(held[:size])
        del held[:size]
        return taken

    while True:
        # A payload that ends with a line break leaves breaks over where its file ends.
        del held[:len(held) - len(held.lstrip(breaks))]
        if not held:
            piece = next(pieces, None)
            if piece is None:
                return
            held.extend(piece + end)
            continue
        version, *lines = take(held.index(end) + len(end)).decode().strip().split(CRLF)
        if not version.startswith("WARC/"):
            raise ValueError(f"no WARC record begins with {version[:50]!r}")
        headers = dict(line.split(": ", 1) for line in lines)
        block = take(int(headers["Content-Length"]))
        if take(len(end)) != end:
            raise ValueError(f"record {headers.get('WARC-Record-ID')} has a wrong length")
        http_end = block.index(end) + len(end)
        http = block[:http_end].decode().split(CRLF)
        headers["payload-bytes"] = next(x for x in http if x.startswith("Content-Length: "))[16:]
        yield headers, block[http_end:]


def _bare(urn: str | None) -> str | None:
    return urn[len("<urn:record:"):-1] or None if urn else None


def read_archives(spark: SparkSession, path: str, with_payload: bool = False) -> DataFrame:
    """The records of the archives in ``path``; payload (binary) on request.

    A revisit's payload is null and its payload_bytes are those of the response
    it refers to.  Files are read as streams, so their size does not matter.
    """
    names = [x.split()[0] for x in RECORD_SCHEMA.split(", ")] + ["payload"] * with_payload
    schema = RECORD_SCHEMA + (", payload binary" if with_payload else "")
    types = [pa.string()] * 5 + [pa.int64()] + [pa.binary()] * with_payload

    def row(h: dict[str, str], payload: bytes) -> list:
        kind, size = h["WARC-Type"], int(h["payload-bytes"])
        if kind == "response" and size != len(payload):
            raise ValueError(f"{h['WARC-Record-ID']}: payload is cut short")
        return [kind, _bare(h["WARC-Record-ID"]), h.get("WARC-Target-URI"),
                _bare(h.get("WARC-Refers-To")), h["WARC-Payload-Digest"].removeprefix("sha1:"),
                size] + [payload if kind == "response" else None] * with_payload

    def rows(batches):
        pieces = (piece.as_py() for batch in batches for piece in batch.column(0))
        waiting, size = [], 0
        for headers, payload in parse_records(pieces):
            waiting.append(row(headers, payload))
            size += BYTES_A_ROW + len(payload) * with_payload
            if size > BATCH_BYTES:
                yield batch_of(waiting)
                waiting, size = [], 0
        if waiting:
            yield batch_of(waiting)

    def batch_of(waiting: list[list]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [pa.array(c, t) for c, t in zip(zip(*waiting), types)], names)

    # A gzip file is never split, so one task gets its pieces in order.
    pieces = spark.read.text(path, lineSep=RECORD_END, pathGlobFilter="*.gz")
    return pieces.select(F.col("value").cast("binary")).mapInArrow(rows, schema)

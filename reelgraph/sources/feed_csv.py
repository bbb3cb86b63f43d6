"""Reading raw metadata CSV drops.

Each file has a header row with the metadata column names.  Overviews may
contain commas, doubled quotes and line breaks inside quotes, so records
are parsed with ``multiLine`` and '"' as the escape character; every field
is read as text, blanks kept (Spark's CSV writer trims them by default), and
typed afterwards by the strict numeral rules.  A
multi-line CSV file cannot be split, so each file is one task: drop many
moderate files rather than one huge one, and convert them to a columnar
table once (``load_metadata_csv``).

Files from several senders often order their columns differently.
``read_csv_by_header`` reads them together, each by its own header.
"""

from __future__ import annotations

import csv
import io
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

RAW_FIELDS = ("imdb_id", "budget", "revenue", "popularity", "vote_average",
              "vote_count", "overview")
#: What tells deliveries and their records apart, where files carry it.
ARRIVAL_FIELDS = ("file_name", "line_no", "received_at", "changed_at")
BATCH_RECORDS = 10_000


def _records(text: str, fields: Sequence[str]) -> Iterator[list[str | None]]:
    """The records of one file, with ``fields`` found by the file's header.

    Fields that the file lacks are null, as are empty fields without quotes.  Further
    columns are left out.
    """
    lines = csv.reader(io.StringIO(text, newline=""), quoting=csv.QUOTE_NOTNULL)
    header = [(name or "").strip() for name in next(lines, [])]
    places = [header.index(f) if f in header else len(header) for f in fields]
    for values in lines:
        if values:
            yield [values[i] if i < min(len(values), len(header)) else None for i in places]


def read_csv_by_header(spark: SparkSession, path: str,
                       fields: Sequence[str] = (*ARRIVAL_FIELDS, *RAW_FIELDS)) -> DataFrame:
    """Raw records of all CSV files under ``path``, a value belonging to the column that its
    own file's header names.  All columns are text.

    Each file is read by one task and held in its memory.
    """
    names = list(fields)

    def rows(batches):
        csv.field_size_limit(2 ** 31 - 1)
        for batch in batches:
            for content in batch.column(0):
                found = _records(content.as_py().decode("utf-8-sig"), names)
                while some := [r for _, r in zip(range(BATCH_RECORDS), found)]:
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(c, pa.string()) for c in zip(*some)], names)

    files = spark.read.format("binaryFile").load(path)
    return files.select("content").mapInArrow(rows, ", ".join(f"{n} string" for n in names))


def read_metadata_csv(spark: SparkSession, path: str) -> DataFrame:
    """Raw records of the CSV files under ``path``, all columns as text.

    Adds file_name (the source file) so a record can be traced back.
    Columns missing from a file (a short row) read as null.  Files whose
    headers differ, also only in order, cannot be read together: the read
    fails instead of putting values into the wrong columns.
    """
    raw = (spark.read.option("header", True).option("multiLine", True)
           .option("escape", '"').option("mode", "PERMISSIVE")
           .option("ignoreLeadingWhiteSpace", False)
           .option("ignoreTrailingWhiteSpace", False)
           .option("inferSchema", False).option("enforceSchema", False).csv(path))
    cols = [F.col(c) if c in raw.columns else F.lit(None).cast("string").alias(c)
            for c in RAW_FIELDS]
    return raw.select(F.input_file_name().alias("file_name"), *cols)


def write_metadata_csv(records: DataFrame, path: str) -> None:
    """Write raw records as header CSV files readable by ``read_metadata_csv``."""
    (records.select(*RAW_FIELDS).write.mode("errorifexists")
     .option("header", True).option("escape", '"').option("quoteAll", True)
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
     .csv(path))

"""Small documents with everything that tends to break text operators.

All names, addresses and numbers are made up for the tests.
"""

COPY = "the quick brown fox jumps over the lazy dog and runs away from the old farm " * 4

TEXTS = [
    None, "", " \t\n", "word", "two words", COPY, COPY, COPY + "twice", COPY.upper(),
    "É à  ünï\r\n\x0bcode \U0001f600 " * 30,
    "mail ann.lee@mail.example.com, or a@b.c%d@e.f; x@@y.z a@b .c@d",
    "hosts 10.0.0.1 10.0.0.256 1.2.3.4.5.6.7.8 007.1.2.3 and 1.2.3",
    "card 4111 1111 1111 1111, 4111-1111-1111-1112, 4111  1111 1111 1111, 12 3",
    "call +1 (523) 555-1055 or +44 20 7946 0000 0000 00, +1-2, ++49 30 1234567 x",
    "\U0001f600 +49 30 1234567, 5500 0000 0000 0004 at 8.8.8.8 by me@example.org",
    "1" * 3000 + "@" + "a" * 3000 + ".b", "12 " * 2000, "a%b " * 50, "same line\n" * 20 + "x",
    "long " * 30000,
]


def documents(spark, texts=TEXTS, extra=True):
    """Rows with a null id, repeated ids and clashing extra columns."""
    rows = [(i, t, ["s1", "s2", None][i % 3], i % 2) for i, t in enumerate(texts)]
    if texts is TEXTS:
        rows += [rows[5], (None, "no id here", None, None), (3, "same id, other text", "s2", 1)]
    df = spark.createDataFrame(
        rows, "doc_id bigint, text string, source string, size int")
    if extra:
        df = df.selectExpr("*", "text AS ids", "1 AS start", "'x' AS threshold", "0 AS _spans", "1 AS _key", "2 AS _row",
                           "doc_id AS component_id", "'en' AS lang", "2 AS kept")
    return df.repartition(3)


def empty(spark):
    return documents(spark).where("1 = 0")

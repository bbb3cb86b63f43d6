"""Find and sanitise personal data, and the terms that give it away.

Patterns find addresses and numbers.  Beyond them, a term can disclose whom or
what a text is about, as a name beside a phone number does.  How much it tells is
measured on the corpus: the pointwise mutual information of term and protected
value, as a share of the value's own information content, is 1 if the term never
stands anywhere else.  Terms above a threshold are generalised to a placeholder,
terms that all but equal the value are removed.

A term counts as seen with a value once for each different surrounding, so copies
of one passage are one observation, and ``min_contexts`` of them are needed.  How
often terms and values occur, alone and together, is counted in different texts.
Values are compared without their spelling: numbers by digits, addresses in lower case.

Everything is a DataFrame expression.  All terms of the corpus are counted, with sums
that begin before the shuffle, and candidates then look up their counts.  Texts are
never shuffled for that.  They are joined only to the few texts that hold disclosing
terms.

Edge cases: a null text is an empty one and stays null when sanitised.  Spans depend on
the text alone, so null or repeated ids and repeated rows do no harm.  Texts of any
length are searched whole.  An empty table gives an empty result.  Other columns,
whatever their names, are kept; one named ``_spans`` is replaced where spans are returned.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..settings import stored

#: In order of precedence where two spans begin together.
KINDS = ("email", "ip", "card", "phone", "term")

_LOCAL = "[A-Za-z0-9._%+-]"
#: Possessive forms of the plain patterns, beginning only where a run of their
#: first class begins or the last match ended: the same matches, in linear time.
PATTERNS = {
    "email": rf"(?:\G|(?<!{_LOCAL})){_LOCAL}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    "card": r"(?<![0-9])(?<![0-9][ -])[0-9](?:[ -]?[0-9]){11,18}+(?![ -]?[0-9])",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
IP_PART = r"0*+(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{0,2})"

SPAN = "struct<start:int,kind:int,end:int,found:string>"
#: Characters on either side of a value, and the words of them nearest to it.
CONTEXT_CHARS, CONTEXT_WORDS = 100, 5
BLOCK = 256
NOT_TERM = r"[^\p{L}\p{N}]+"


def _digits(s: Column) -> Column:
    return F.regexp_replace(s, "[^0-9]", "")


def _luhn(hit: Column) -> Column:
    """Whether the digits' checksum is divisible by 10."""
    digits = F.transform(F.split(F.reverse(_digits(hit)), ""), lambda d: d.cast("int"))
    doubled = F.transform(digits, lambda d, i: F.when(i % 2 == 0, d)
                          .when(d > 4, 2 * d - 9).otherwise(2 * d))
    return F.aggregate(doubled, F.lit(0), lambda a, d: a + F.coalesce(d, F.lit(0))) % 10 == 0


def _valid(kind: str, hit: Column) -> Column:
    if kind == "ip":
        return hit.rlike(rf"^{IP_PART}(?:\.{IP_PART}){{3}}$")
    if kind == "card":
        return _luhn(hit)
    if kind == "phone":
        return F.length(_digits(hit)).between(9, 15)
    return F.lit(True)


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, for a value that inner functions would else work out at every call."""
    return F.transform(F.array(value), use)[0]


def _running_sums(lengths: Column) -> Column:
    """The sums of the first one, two, ... of ``lengths``.

    Adding to an array copies it, so long arrays are summed in blocks first.
    """
    none = F.array().cast("array<int>")

    def simple(xs):
        return F.aggregate(xs, none, lambda acc, x: F.array_append(
            acc, x + F.coalesce(F.get(acc, F.size(acc) - 1), F.lit(0))))

    def in_blocks(xs):
        starts = F.sequence(F.lit(0), F.floor((F.size(xs) - 1) / BLOCK).cast("int"))
        return F.transform(starts, lambda b: simple(F.slice(xs, b * BLOCK + 1, F.lit(BLOCK))))

    def joined(blocks):
        totals = simple(F.transform(blocks, lambda b: F.element_at(b, -1)))
        return _once(totals, lambda before: F.flatten(F.transform(
            blocks, lambda b, i: F.transform(
                b, lambda x: x + F.coalesce(F.get(before, i - 1), F.lit(0))))))

    return _once(_once(lengths, in_blocks), joined)


def _located(text: Column, pattern: Column, hits: Column, kind: int,
             found: Column | None = None) -> Column:
    """Spans of ``hits``, one or more, all matches of ``pattern``: what lies between them
    is what splitting at the pattern leaves, so lengths add up to places."""
    lengths = F.zip_with(hits, F.split(text, pattern, -1),
                         lambda hit, gap: F.coalesce(F.length(hit), F.lit(0)) + F.length(gap))
    ends = F.slice(_running_sums(lengths), 1, F.size(hits))
    return F.transform(F.arrays_zip(hits.alias("hit"), ends.alias("end")), lambda x: F.struct(
        (x["end"] - F.length(x["hit"])).alias("start"), F.lit(kind).alias("kind"),
        x["end"].alias("end"), (x["hit"] if found is None else found).alias("found")))


def _valid_spans(text: Column, kind: str, pattern: str) -> Column:
    spans = _located(text, F.lit(pattern), F.col(f"_{kind}"), KINDS.index(kind))
    return (F.when(F.size(f"_{kind}") > 0, F.filter(spans, lambda s: _valid(kind, s["found"])))
            .otherwise(F.array().cast(f"array<{SPAN}>")))


def with_spans(docs: DataFrame) -> DataFrame:
    """Add ``_spans`` to ``docs(text, ...)``: the patterns' spans by start and kind.

    Places count code points from 0, the end is exclusive.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    needs = {"email": text.contains("@"), "phone": text.contains("+")}
    none = F.array().cast("array<string>")
    hits = docs.select("*", *[
        F.when(needs.get(k, F.lit(True)), F.regexp_extract_all(text, F.lit(p), F.lit(0)))
        .otherwise(none).alias(f"_{k}") for k, p in PATTERNS.items()])
    found = [_valid_spans(text, k, p) for k, p in PATTERNS.items()]
    return hits.select(*[F.col(f"`{c}`") for c in docs.columns],
                       F.array_sort(F.concat(*found)).alias("_spans"))


def _terms(text: Column) -> Column:
    return F.filter(F.split(F.lower(text), NOT_TERM), lambda w: w != "")


def _value(s: Column) -> Column:
    """What a span says, however it is spelt."""
    return (F.when(s["kind"] == KINDS.index("email"), F.lower(s["found"]))
            .when(s["kind"] == KINDS.index("ip"), s["found"]).otherwise(_digits(s["found"])))


def _spot(text: Column, s: Column) -> Column:
    """A span's value and the text around it, on the right with one character more."""
    return F.struct(
        _value(s).alias("value"), (s["start"] > CONTEXT_CHARS).alias("cut"),
        F.substring(text, F.greatest(s["start"] - CONTEXT_CHARS, F.lit(0)) + 1,
                    F.least(s["start"], F.lit(CONTEXT_CHARS))).alias("left"),
        F.substring(text, s["end"] + 1, F.lit(CONTEXT_CHARS + 1)).alias("right"))


def _seen_together(found: DataFrame) -> DataFrame:
    """(term, value, surrounding, doc) for the words around every span of ``found``.

    Surroundings are cut out before spans become rows, so no row carries a whole text.
    """
    s = (found.select(F.xxhash64("text").alias("doc"), F.transform(
        "_spans", lambda s: _spot(F.col("text"), s)).alias("spots"))
        .select("doc", F.explode("spots").alias("s")).select("doc", "s.*"))
    # Where the text goes on, the word at the far edge may be cut off and is left out.
    left = F.when(F.col("cut"), F.regexp_replace("left", r"^\S{0,100}\s", "")).otherwise(
        F.col("left"))
    right = F.when(F.length("right") > CONTEXT_CHARS, F.regexp_replace(
        F.substring("right", 1, CONTEXT_CHARS), r"\s\S{0,100}$", "")).otherwise(F.col("right"))
    around = s.select("doc", "value",
                      F.slice(F.reverse(_terms(left)), 1, CONTEXT_WORDS).alias("b"),
                      F.slice(_terms(right), 1, CONTEXT_WORDS).alias("a"))
    return around.select(F.explode(F.array_distinct(F.concat("b", "a"))).alias("term"), "value",
                         F.xxhash64("b", "a").alias("surrounding"), "doc")


def disclosing_terms(docs: DataFrame, found: DataFrame, min_contexts: int = 3,
                     generalise_at: float = 0.9) -> DataFrame:
    """(term, disclosure) of the terms that tell at least ``generalise_at``.

    ``docs`` is the corpus, ``found`` its rows with spans.
    """
    together = stored(
        _seen_together(found).groupBy("term", "value")
        .agg(F.count_distinct("surrounding").alias("contexts"),
             F.count_distinct("doc").alias("both"))
        .where(F.col("contexts") >= min_contexts), "pii_terms")
    if together.isEmpty():
        return together.select("term", F.lit(1.0).alias("disclosure"))
    doc = F.xxhash64("text").alias("doc")
    texts = stored(docs.groupBy(doc).agg(F.count(F.lit(1)).alias("copies")), "pii_texts")
    copied = stored(texts.where(F.col("copies") > 1), "pii_copied")
    # Each copy counts as its share of one text.
    words = (docs.select(doc, _terms(F.col("text")).alias("terms")).join(copied, "doc", "left")
             .select("copies", F.explode(F.array_distinct("terms")).alias("term")))
    with_term = words.groupBy("term").agg(F.round(F.sum(
        F.lit(1.0) / F.coalesce("copies", F.lit(1)))).alias("with_term"))
    with_value = (found.select(doc, F.transform("_spans", _value).alias("values"))
        .select("doc", F.explode(F.array_distinct("values")).alias("value"))
        .groupBy("value").agg(F.count_distinct("doc").alias("with_value")))
    n = float(texts.count())
    information = F.log(F.lit(n) / F.col("with_value"))
    shared = F.log(F.lit(n) * F.col("both")
                   / (F.col("with_term") * F.col("with_value")))
    return stored(together.join(with_term, "term").join(with_value, "value")
                  .where(information > 0)
                  .groupBy("term").agg(F.max(shared / information).alias("disclosure"))
                  .where(F.col("disclosure") >= generalise_at), "pii_disclosing")


def _quoted(term: Column) -> Column:
    return F.concat(F.lit(r"(?iu)(?<![\p{L}\p{N}])"), term, F.lit(r"(?![\p{L}\p{N}])"))


def _holders(docs: DataFrame, terms: DataFrame) -> DataFrame:
    """(_key, _held): the disclosing terms of each text that holds any."""
    words = (docs.select(F.xxhash64("text").alias("_key"), _terms(F.col("text")).alias("terms"))
             .select("_key", F.explode(F.array_distinct("terms")).alias("term")))
    return stored(words.join(terms, "term").groupBy("_key").agg(
        F.collect_set(F.struct("term", "disclosure")).alias("_held")), "pii_holders")


def _term_spans(text: Column, held: Column) -> Column:
    """Where ``text`` holds each of the ``held`` terms."""
    def spans(term):
        pattern = _quoted(term["term"])
        return _once(F.regexp_extract_all(text, pattern, F.lit(0)), lambda hits: F.when(
            F.size(hits) > 0, _located(text, pattern, hits, KINDS.index("term"),
                                       term["disclosure"].cast("string"))))

    none = F.array().cast(f"array<{SPAN}>")
    return F.coalesce(F.flatten(F.transform(held, lambda t: F.coalesce(spans(t), none))), none)


def _find(docs: DataFrame, **options) -> DataFrame:
    """(_row, text, _spans) with the other columns of ``docs`` in ``_row``."""
    others = [F.col(f"`{c}`") for c in docs.columns if c != "text"]
    spotted = with_spans(docs.select("text", F.struct(F.lit(0), *others).alias("_row")))
    found = stored(spotted.where(F.size("_spans") > 0).select("text", "_spans"), "pii_found")
    terms = disclosing_terms(docs.select("text"), found, **options)
    if terms.isEmpty():
        return spotted
    holders = _holders(docs, terms)
    return (spotted.withColumn("_key", F.xxhash64("text")).join(holders, "_key", "left")
            .select("_row", "text", F.array_sort(F.concat(
                "_spans", _term_spans(F.col("text"), F.col("_held")))).alias("_spans")))


def _unpacked(docs: DataFrame, text: Column) -> list[Column]:
    return [(text if c == "text" else F.col("_row")[c]).alias(c) for c in docs.columns]


def find(docs: DataFrame, **options) -> DataFrame:
    """``docs(text, ...)`` with ``_spans``: patterns' and terms' spans.

    Options are those of :func:`disclosing_terms`.  A term's ``found`` holds how
    much it discloses.
    """
    docs = docs.drop("_spans")
    return _find(docs, **options).select(*_unpacked(docs, F.col("text")), "_spans")


def sanitise(docs: DataFrame, remove_at: float = 0.97, **options) -> DataFrame:
    """``docs`` with personal data in ``text`` replaced by its kind in brackets.

    Disclosing terms become [TERM], or nothing from ``remove_at`` on.  Spans that
    overlap are replaced as one, by the kind of the first.
    """
    text = F.col("text")
    names = F.array(*[F.lit(f"[{k.upper()}]") for k in KINDS])

    def step(acc, s):
        gone = (s["kind"] == KINDS.index("term")) & (s["found"].cast("double") >= remove_at)
        new = F.when(gone, "").otherwise(F.element_at(names, s["kind"] + 1))
        kept = F.substring(text, acc["at"] + 1, s["start"] - acc["at"])
        inside = s["start"] < acc["at"]
        return F.struct(
            F.greatest(acc["at"], s["end"]).alias("at"),
            F.when(inside, acc["parts"]).otherwise(F.concat(acc["parts"], F.array(kept, new)))
            .alias("parts"))

    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("parts"))
    clean = F.aggregate("_spans", start, step, lambda acc: F.concat(
        F.array_join(acc["parts"], ""), F.substring(text, acc["at"] + 1, F.length(text))))
    clean = F.when(F.size("_spans") > 0, clean).otherwise(text)
    return _find(docs, **options).select(*_unpacked(docs, clean))


def written(spans: Column) -> Column:
    """Spans as kind:start:end, comma-joined."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", F.element_at(names, s["kind"] + 1), s["start"], s["end"])), ",")

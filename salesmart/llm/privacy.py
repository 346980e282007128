"""Personal data in texts, and the terms around it that give it away.

Patterns find e-mail addresses, IP addresses, payment cards (Luhn) and phone numbers. Each value found is
a protected entity. The words of the texts that hold it are then weighed by what they tell about it: with
co-occurrence counts over the corpus, the pointwise mutual information of a term and an entity, over the
entity's information content, is 1 if the term occurs with nothing else and near 0 if it occurs
everywhere. Terms at or above ``DISCLOSURE`` are spans of kind ``term`` wherever they stand
in the texts with the entity. All counts are of distinct texts. Spans of personal data are replaced by their kind, terms by the general ``[term]``.

The counts are smoothed so that meeting once, as every word of a text does with every entity in it, stays
just below ``DISCLOSURE`` in a corpus of any size. An address counts as one more context of the words it is
made of, so a name is also found beside an address that stands in a single text.

All steps are DataFrame functions. Positions count code points, ends are exclusive. Null texts count as
empty and are returned as null; an empty table gives an empty result. Repeated rows are all reported.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.llm.common import stored, text_of

#: Possessive quantifiers and the look-behind keep the time linear on long runs of digits or letters.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
TERM = r"[\p{L}][\p{L}\p{N}]++"
DISCLOSURE = 0.8
#: Characters in each of the blocks in which long texts are cut up.
BLOCK = 1024


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once, however often the body names it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def running(values: Column, join: Callable[[Column, Column], Column]) -> Column:
    """Every element of an array joined with all before it, in log n passes: the n-th one reaches 2^n elements back."""
    def passes(whole: Column) -> Column:
        shifts = F.filter(F.array(*(F.lit(1 << k) for k in range(31))), lambda shift: shift < F.size(whole))
        return F.aggregate(shifts, whole, lambda done, shift: F.transform(
            done, lambda x, i: F.when(i >= shift, join(x, F.get(done, i - shift))).otherwise(x)))

    return _let(values, passes)


def _parts(text: Column, pattern: str) -> Column:
    """Array of (gap, value): each match with the text before it; the last gap has no match behind it."""
    return F.arrays_zip(F.split(text, pattern, -1).alias("gap"), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("value"))


def matches(text: Column, pattern: str) -> Column:
    """Array of (start, end, value) of all matches, leftmost first."""
    def placed(parts: Column) -> Column:
        ends = running(F.transform(parts, lambda p: F.length(p["gap"]) + F.length(p["value"])), lambda x, before: x + before)
        return F.zip_with(parts, ends, lambda p, end: F.struct(
            (end - F.length(p["value"])).alias("start"), end.alias("end"), p["value"].alias("value")))

    return _let(F.filter(_parts(text, pattern), lambda p: p["value"].isNotNull()), placed)


def _luhn(digits: Column) -> Column:
    each = F.transform(F.split(F.reverse(digits), ""), lambda d, i: F.when(i % 2 == 0, d.try_cast("int")).otherwise(
        F.element_at(F.array(*map(F.lit, (0, 2, 4, 6, 8, 1, 3, 5, 7, 9))), d.try_cast("int") + 1)))
    return F.aggregate(each, F.lit(0), lambda total, d: total + F.coalesce(d, F.lit(0))) % 10 == 0


def _valid(kind: str, value: Column) -> Column:
    digits = F.regexp_replace(value, "[^0-9]", "")
    if kind == "ip":
        return value.rlike(r"^(0*(25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])(\.|$)){4}$")
    if kind == "card":
        return F.length(digits).between(13, 19) & _luhn(digits)
    return F.length(digits).between(9, 15) if kind == "phone" else F.lit(True)


def _spans_of(kind: str, text: Column) -> Column:
    valid = F.filter(matches(text, PATTERNS[kind]), lambda m: _valid(kind, m["value"]))
    return F.transform(valid, lambda m: F.struct(
        F.lit(kind).alias("kind"), m["start"].alias("start"), m["end"].alias("end"), m["value"].alias("value")))


def personal_spans(text: Column) -> Column:
    """Array of (kind, start, end, value), by kind and start."""
    return F.concat(*[_spans_of(kind, text) for kind in PATTERNS])


def _entity(kind: Column, value: Column) -> Column:
    """The value without what may be written differently."""
    return F.when(kind == "email", F.lower(value)).otherwise(F.regexp_replace(value, "[^0-9.]", ""))


def _blanked(text: Column) -> Column:
    """The text with line feeds in place of personal data, so that all other positions stay."""
    def without(kind: str, text: Column) -> Column:
        blank = lambda value: F.when(_valid(kind, value), F.repeat(F.lit("\n"), F.length(value))).otherwise(value)
        return F.array_join(F.transform(_parts(text, PATTERNS[kind]), lambda p: F.concat(
            p["gap"], F.coalesce(blank(p["value"]), F.lit("")))), "")

    for kind in PATTERNS:
        text = _let(text, partial(without, kind))
    return text


def _terms(text: Column) -> Column:
    """The distinct terms of a text in lower case."""
    return F.array_distinct(F.transform(F.regexp_extract_all(text, F.lit(TERM), F.lit(0)), F.lower))


def _disclosing(held: DataFrame, docs: DataFrame, copies: DataFrame, n: int, disclosure: float) -> DataFrame:
    """``row_id, words``: the terms that give an entity of the row away.

    ``held`` has the rows with entities and their text without them, ``docs`` all ``n`` texts, ``copies`` how often repeated ones occur."""
    # The copies of a text count as one together.
    share = F.coalesce(1 / F.col("copies"), F.lit(1.0))
    each = stored(held.join(copies, "copy", "left").select("row_id", share.alias("share"), F.explode(F.array_distinct(
        F.transform("spans", lambda s: _entity(s["kind"], s["value"])))).alias("entity")), "entities")
    entities = stored(each.groupBy("entity").agg(F.sum("share").alias("mentions")), "mentions")
    beside = held.select("row_id", F.explode(_terms(F.col("rest"))).alias("term"))
    parts = F.regexp_extract_all("entity", F.lit(TERM), F.lit(0))
    # Whoever met once stays below the threshold. So an entity of one text is only paired with the words it is made of.
    often = each.join(entities.where("mentions > 1.5").select("entity"), "entity", "left_semi").join(beside, "row_id")
    once = each.join(entities.where("mentions <= 1.5").select("entity"), "entity", "left_semi").withColumn(
        "term", F.explode(F.array_distinct(parts))).join(beside, ["row_id", "term"])
    met = stored(often.unionByName(once), "pairs")
    together = met.groupBy("entity", "term").agg(F.sum("share").alias("both"))
    together = stored(together.withColumn("named", F.array_contains(parts, F.col("term")).cast("int")).where("both + named > 1.5"), "counts")
    docs = docs.withColumn("copy", F.xxhash64("text")).join(copies, "copy", "left").select("text", share.alias("share"))
    words = docs.select("share", F.explode(_terms(F.col("text"))).alias("term"))
    texts = words.join(together.select("term").distinct(), "term", "left_semi").groupBy("term").agg(F.sum("share").alias("texts"))
    n -= copies.agg(F.coalesce(F.sum(F.col("copies") - 1), F.lit(0))).first()[0]
    both, mentions, total = F.col("both") + F.col("named"), F.col("mentions") + F.col("named"), n + F.col("named")
    smoothed = F.greatest(F.col("texts") + F.col("named"), both) + n ** (1 - disclosure)
    told = together.join(entities, "entity").join(texts, "term").withColumn(
        "told", F.log2(both * total / (mentions * smoothed)) / F.log2((total + 1) / mentions))
    return met.join(told.where(F.col("told") >= disclosure).select("entity", "term"), ["entity", "term"], "left_semi").groupBy(
        "row_id").agg(F.collect_set("term").alias("words"))


def find_personal(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", disclosure: float = DISCLOSURE) -> DataFrame:
    """``row_id, id, spans, terms`` for every document; ``spans`` are personal data, ``terms`` what gives them away."""
    text = text_of("text")
    own = docs.select(F.monotonically_increasing_id().alias("row_id"), F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    rows = stored(own.withColumn("spans", personal_spans(text)).select(
        "row_id", "id", "spans", F.xxhash64(text).alias("copy"), F.when(F.size("spans") > 0, _blanked(text)).alias("rest")), "spans")
    copies = stored(rows.groupBy("copy").agg(F.count("*").alias("copies")).where("copies > 1"), "copies")
    held = rows.where("rest is not null")
    words = _disclosing(held, docs.select(text_of(text_col).alias("text")), copies, rows.count(), disclosure)
    places = F.filter(matches(F.col("rest"), TERM), lambda m: F.array_contains("words", F.lower(m["value"])))
    terms = held.join(words, "row_id").select("row_id", F.transform(places, lambda m: F.struct(m["start"], m["end"])).alias("terms"))
    return rows.select("row_id", "id", "spans").join(terms, "row_id", "left")


def _listed(spans: Column, kind: Column | None = None) -> Column:
    return F.transform(spans, lambda s: F.concat_ws(":", s["kind"] if kind is None else kind, s["start"], s["end"]))


def span_digests(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document: id, the number of spans of each kind, a digest of these spans, and all spans as text."""
    found = find_personal(docs, id_col, text_col)
    base = _listed(F.col("spans"))
    terms = F.coalesce(_listed(F.col("terms"), F.lit("term")), F.array().cast("array<string>"))
    number = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    counts = [number(kind) for kind in PATTERNS]
    return found.select(F.col("id").alias(id_col), *counts, F.sha2(F.array_join(base, ","), 256).alias("base_sha256"),
                        F.array_join(F.concat(base, terms), ",").alias("spans"))


def redact(text: Column, spans: Column) -> Column:
    """The text with each span (start, end, kind), in order of start, replaced by its kind; overlapping ones become one."""
    def part(blocks: Column, start: Column, end: Column) -> Column:
        # Characters are found by counting from the front, so only the blocks around the part are searched.
        first = F.floor(start / BLOCK).cast("int")
        near = F.array_join(F.slice(blocks, first + 1, F.floor((end - 1) / BLOCK).cast("int") - first + 1), "")
        return F.when(end > start, F.substring(near, start - first * BLOCK + 1, end - start)).otherwise("")

    def replaced(blocks: Column, spans: Column, reach: Column) -> Column:
        before = lambda i: F.coalesce(F.get(reach, i - 1), F.lit(0))
        pieces = F.transform(spans, lambda s, i: F.when(s["start"] >= before(i), F.concat(
            part(blocks, before(i), s["start"]), F.lit("["), s["kind"], F.lit("]"))).otherwise(""))
        return F.concat(F.array_join(pieces, ""), part(blocks, before(F.size(spans)), F.length(text)))

    return _let(F.regexp_extract_all(text, F.lit(f"(?s).{{1,{BLOCK}}}"), F.lit(0)), lambda blocks: _let(spans, lambda found: _let(
        running(F.transform(found, lambda s: s["end"]), F.greatest), lambda reach: replaced(blocks, found, reach))))


def sanitise(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The id and the sanitised text of every document."""
    rows = stored(docs.select(F.monotonically_increasing_id().alias("key"), F.col(id_col).alias("id"), F.col(text_col).alias("text")), "documents")
    found = find_personal(rows.select(F.struct("key", "id").alias("doc"), "text"), "doc", "text")
    place = lambda s, kind: F.struct(s["start"].alias("start"), s["end"].alias("end"), kind.alias("kind"))
    spans = F.array_sort(F.concat(F.transform("spans", lambda s: place(s, s["kind"])),
                                  F.coalesce(F.transform("terms", lambda s: place(s, F.lit("term"))),
                                             F.expr("cast(array() as array<struct<start:int,end:int,kind:string>>)"))))
    return rows.join(found.select(F.col("id.key").alias("key"), spans.alias("spans")), "key").select(
        F.col("id").alias(id_col), redact(F.col("text"), F.col("spans")).alias(text_col))


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in all documents of a folder."""
    return span_digests(spark.read.parquet(f"{folder}/documents.parquet"))

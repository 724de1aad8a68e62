"""Document fingerprints: the k smallest hashes of a text's word shingles.

Such a sketch estimates how many distinct shingles a text has, how alike two
texts are and how much of one the other contains, and the sketch of several
parts is made from theirs.  Everything here is a column expression."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.frames import key_ranges, range_of

SIZE, SHINGLE = 128, 5


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is evaluated once, however often it is used."""
    return F.transform(F.array(value), body)[0]


def sketch(text: Column, size: int = SIZE, shingle: int = SHINGLE) -> Column:
    """The ``size`` smallest distinct hashes of the text's shingles of
    ``shingle`` lower-cased words; fewer words are one shingle, none give an
    empty sketch, and so does a null text."""
    words = F.array_remove(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[\x20\x09-\x0D]+"), "")
    shingles = _let(F.transform(words, lambda w: F.xxhash64(w)), lambda h: F.when(F.size(h) > 0, F.transform(
        F.sequence(F.lit(1), F.greatest(F.size(h) - (shingle - 1), F.lit(1))),
        lambda i: F.xxhash64(F.slice(h, i, shingle)))).otherwise(F.array().cast("array<long>")))
    return F.slice(F.sort_array(F.array_distinct(shingles)), 1, size)


def merge(a: Column, b: Column, size: int = SIZE) -> Column:
    """The sketch of two parts together."""
    return F.slice(F.sort_array(F.array_union(a, b)), 1, size)


def resemblance(a: Column, b: Column, size: int = SIZE) -> Column:
    """The estimated share, 0 to 1, of the shingles of both texts that they
    have in common; 1 for two texts without words."""
    return _let(merge(a, b, size), lambda u: F.when(F.size(u) == 0, F.lit(1.0)).otherwise(
        F.size(F.array_intersect(F.array_intersect(u, a), b)) / F.size(u)))


def distinct_shingles(a: Column, size: int = SIZE) -> Column:
    """The estimated number of distinct shingles; exact below ``size``."""
    share = (F.array_max(a).cast("double") + 2.0**63) / 2.0**64
    return F.when(F.size(a) < size, F.size(a).cast("double")).otherwise((size - 1) / share)


def containment(a: Column, b: Column, size: int = SIZE) -> Column:
    """The estimated share of the shingles of ``a`` that ``b`` has; 1 if ``a`` has none."""
    both = resemblance(a, b, size) * distinct_shingles(merge(a, b, size), size)
    return F.when(F.size(a) == 0, F.lit(1.0)).otherwise(F.least(F.lit(1.0), both / distinct_shingles(a, size)))


def as_text(a: Column) -> Column:
    """A sketch as text: 16 lowercase hex digits for each hash."""
    return F.lower(F.array_join(F.transform(a, lambda h: F.lpad(F.hex(h), 16, "0")), ""))


def with_next(docs: DataFrame, target: int = 32 << 20) -> tuple[DataFrame, Window]:
    """``docs`` (doc_id, text) cut into ranges of doc_id of about ``target``
    bytes of text, and the window in which lead() finds a row's next document.
    Rows with ``own`` false repeat the first document of the next range, or
    after the last range the first of all; drop them in the end."""
    cuts, parts = key_ranges(docs, "doc_id", F.octet_length("text") + F.lit(1), target)
    first = docs.agg(F.min("doc_id").alias("least"), F.count_if(F.col("doc_id").isNull()).alias("nulls")).first()
    least = F.lit(None if first["nulls"] else first["least"]).cast("long")
    part = range_of(F.col("doc_id"), cuts)
    place = lambda part, turn, own: F.struct(part.cast("int").alias("part"), F.lit(turn).alias("turn"), F.lit(own).alias("own"))
    starts = range_of(F.col("doc_id") - 1, cuts) < part
    places = F.array_compact(F.array(place(part, 0, True), F.when(starts, place(part - 1, 0, False)),
                                     F.when(F.col("doc_id").eqNullSafe(least), place(F.lit(parts - 1), 1, False))))
    placed = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), F.explode(places).alias("p"))
    # One range for each task: hashing the ranges would give some tasks several.
    return (placed.select("doc_id", "text", "p.*").repartitionById(parts, "part"),
            Window.partitionBy("part").orderBy("turn", F.col("doc_id").asc_nulls_first(), "text"))


def edited_copies(docs: DataFrame) -> DataFrame:
    """Fingerprints every text of ``docs`` (doc_id, text) and an edited copy of
    it, whose last quarter is replaced by the beginning of the next document
    in ascending order of doc_id (after the last, the first).

    One row per row of ``docs``: doc_id, n_chars, edited_sha256, fingerprint,
    edited_fingerprint, and the estimated likeness of the text to its edited
    copy (near_edited) and to the next document (near_next).  A null text is
    empty; rows with equal or null doc_ids follow each other by their text,
    nulls first; a single document follows itself; other columns are ignored;
    an empty table gives no rows."""
    placed, window = with_next(docs)
    cut = F.floor(F.length("text") / 4).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), F.length("text") - cut),
                      F.substring(F.coalesce(F.lead("text").over(window), F.lit("")), F.lit(1), cut))
    made = (placed.withColumn("edited", edited)
            .withColumns({"print": sketch(F.col("text")), "edited_print": sketch(F.col("edited"))})
            .withColumns({"n_chars": F.length("text").cast("long"), "edited_sha256": F.sha2("edited", 256)})
            .drop("edited").withColumn("next_print", F.lead("print").over(window)).filter("own"))
    return made.select(
        "doc_id", "n_chars", "edited_sha256", as_text(F.col("print")).alias("fingerprint"),
        as_text(F.col("edited_print")).alias("edited_fingerprint"),
        resemblance(F.col("print"), F.col("edited_print")).alias("near_edited"),
        resemblance(F.col("print"), F.col("next_print")).alias("near_next"))

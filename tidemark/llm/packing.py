"""Harmonic packing of documents into fixed-length training sequences.

A sequence of C tokens holds exactly C // n pieces of length n, so each piece
length is a class whose sequences fill by counting alone.  Documents are cut
into the largest lengths that leave almost no rest in their sequences; workers
number the pieces of a class independently, and a small table of counts turns
these numbers into sequences.  Only the last, incomplete sequence of each
class is packed by search, over a number of pieces that the sequence length
bounds whatever the size of the corpus."""

from __future__ import annotations

import zlib
from functools import lru_cache

import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import _parse_datatype_string

from tidemark.llm.encoders import encoder, read_definition
from tidemark.llm.frames import stored, texts

PIECES = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, part int, number long"
PLACES = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"


@lru_cache
def piece_lengths(capacity: int, slack: int) -> tuple[int, ...]:
    """For each count of tokens still to place, the length of the next piece:
    the largest length whose full sequences leave at most ``slack`` unused."""
    best, out = 0, []
    for n in range(capacity + 1):
        if n and capacity % n <= slack:
            best = n
        out.append(best)
    return tuple(out)


def cut_lengths(tokens: int, capacity: int, slack: int) -> list[int]:
    """Cuts a document of ``tokens`` tokens into piece lengths, longest first."""
    steps, cuts = piece_lengths(capacity, slack), []
    while tokens:
        cuts.append(steps[min(tokens, capacity)])
        tokens -= cuts[-1]
    return cuts


def _pieces(docs: DataFrame, tokenizer: str, end_id: int, capacity: int, slack: int) -> DataFrame:
    """Pieces of each document; ``number`` counts those of one length within
    the task ``part``."""
    definition = docs.sparkSession.sparkContext.broadcast(read_definition(tokenizer))
    schema, end = to_arrow_schema(_parse_datatype_string(PIECES)), end_id.to_bytes(4, "little")

    def run(batches):
        encode, part, seen = encoder(definition.value).encode, TaskContext.get().partitionId(), [0] * (capacity + 1)
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), texts(batch)):
                ids, start = memoryview(encode(text) + end), 0
                for n in cut_lengths(len(ids) // 4, capacity, slack):
                    rows.append((doc_id, start, n, zlib.crc32(ids[4 * start:4 * (start + n)]), len(ids) // 4,
                                 part, seen[n]))
                    start, seen[n] = start + n, seen[n] + 1
            columns = zip(*rows) if rows else [[]] * len(schema)
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema)

    return docs.select("doc_id", "text").mapInArrow(run, PIECES)


def pack_rest(pieces: pd.DataFrame, capacity: int) -> pd.DataFrame:
    """Packs pieces first-fit, longest first; adds the sequence number and offset."""
    free, places = [], []
    pieces = pieces.sort_values(["length", "doc_id", "start"], ascending=[False, True, True])
    for n in pieces["length"]:
        at = next((i for i, room in enumerate(free) if room >= n), len(free))
        if at == len(free):
            free.append(capacity)
        places.append((at, capacity - free[at]))
        free[at] -= n
    return pieces.assign(sequence_id=[p[0] for p in places], offset=[p[1] for p in places])


def pack_documents(docs: DataFrame, tokenizer: str, end_id: int, capacity: int = 2048, slack: int = 16) -> DataFrame:
    """Packs every document of ``docs`` (doc_id, text), encoded by the file
    ``tokenizer`` and closed by ``end_id``, into sequences of at most
    ``capacity`` tokens.

    One row per piece: doc_id, start (tokens of its document before it),
    length, ids_crc32 (of its ids as little-endian unsigned 32-bit integers),
    doc_tokens, sequence_id and offset (its place there).  Each token lies in
    exactly one piece, and offsets in a sequence are gapless from 0.  Full
    sequences leave at most ``slack`` tokens unused.

    A null or empty text is one piece, the end id.  Repeated rows are packed
    as separate documents; a null doc_id stays null; other columns are
    ignored; an empty table gives no rows."""
    pieces = stored(_pieces(docs, tokenizer, end_id, capacity, slack), "pieces")

    counts = pieces.groupBy("part", "length").agg(F.count("*").alias("n"))
    before = F.sum("n").over(Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    counts = counts.select("part", "length", F.coalesce(before, F.lit(0)).alias("before"))
    # One row per piece length, at most `capacity` of them.
    totals = {r["length"]: r["n"] for r in pieces.groupBy("length").agg(F.count("*").alias("n")).collect()}
    classes, base = [], 0
    for length, n in sorted(totals.items(), reverse=True):
        full = n // (capacity // length)
        classes.append((length, full, base))
        base += full
    classes = docs.sparkSession.createDataFrame(classes, "length long, full long, base long")

    per = F.floor(F.lit(capacity) / F.col("length"))
    placed = (pieces.join(counts, ["part", "length"]).join(F.broadcast(classes), "length")
              .withColumn("at", F.col("before") + F.col("number")).withColumn("bin", F.floor(F.col("at") / per)))
    columns = ["doc_id", "start", "length", "ids_crc32", "doc_tokens"]
    whole = placed.filter("bin < full").select(
        *columns, (F.col("base") + F.col("bin")).alias("sequence_id"),
        ((F.col("at") % per) * F.col("length")).cast("long").alias("offset"))

    def pack(group: pd.DataFrame) -> pd.DataFrame:
        packed = pack_rest(group, capacity)
        packed["sequence_id"] += base
        return packed[[*columns, "sequence_id", "offset"]]

    # Fewer than capacity // length pieces of each length: a bounded group.
    rest = placed.filter("bin >= full").select(*columns).groupBy().applyInPandas(pack, PLACES)
    return whole.unionByName(rest)

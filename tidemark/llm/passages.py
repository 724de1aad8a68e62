"""Passages that documents repeat from earlier documents.

Windows of words are matched level by level.  In every full window, the half
window with the smallest hash is an anchor: equal windows have equal anchors,
so matching the few anchors misses nothing.  Only anchors that stand in
several documents are extended to twice their length, in every way that
contains them, and these full windows are matched in turn."""

from __future__ import annotations

import hashlib

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.frames import free_names, map_batches, stored, texts
from tidemark.llm.word_hashes import Words, sequence_hashes


def anchors(words: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Starts and hashes of the anchors of a text, given its words' hashes."""
    if len(words) < window:
        return np.zeros(0, np.int64), np.zeros(0, "u8")
    halves = sequence_hashes(words, window // 2)
    inside = np.lib.stride_tricks.sliding_window_view(halves, window - window // 2 + 1)
    at = np.concatenate([part.argmin(axis=1) for part in np.array_split(inside, -(-len(inside) // 50_000))])
    starts = np.unique(at + np.arange(len(at)))
    return starts, halves[starts]


def extended(starts: np.ndarray, n_words: int, window: int) -> np.ndarray:
    """Starts of all full windows that contain one of the anchors at ``starts``."""
    step = np.zeros(n_words + 1, np.int64)
    np.add.at(step, np.clip(starts - (window - window // 2), 0, n_words), 1)
    np.add.at(step, np.clip(starts + 1, 0, n_words), -1)
    return np.flatnonzero(np.cumsum(step)[:max(0, n_words - window + 1)])


def without_windows(text: str, starts: np.ndarray, window: int) -> tuple[int, str]:
    """How many words the windows at ``starts`` cover, and the other words joined by spaces."""
    words = text.encode("utf-8").split()
    step = np.zeros(len(words) + 1, np.int64)
    np.add.at(step, starts, 1)
    np.add.at(step, np.minimum(starts + window, len(words)), -1)
    keep = np.cumsum(step[:-1]) == 0
    return int((~keep).sum()), b" ".join(w for w, k in zip(words, keep) if k).decode("utf-8")


def _hashed(batch, window: int):
    found = [t.encode("utf-8") for t in texts(batch)]
    hashes = [Words(t).hashes() for t in found]
    marks = [anchors(h, window) for h in hashes]
    return {"doc_id": batch.column("doc_id"), "text_key": batch.column("text_key"), "n_words": [len(h) for h in hashes],
            "words_sha256": [hashlib.sha256(b" ".join(t.split())).hexdigest() for t in found],
            "halves": [h.view("i8") for _, h in marks], "starts": [s for s, _ in marks]}


def repeated_passages(docs: DataFrame, window: int = 50) -> DataFrame:
    """Finds in each row of ``docs`` (doc_id, text) the words covered by a
    window of ``window`` consecutive words that also starts in a document with
    a smaller doc_id.  Words are split at ASCII white space and compared
    unchanged; windows are judged on the input, not on what is left of it.

    One row per row of ``docs``: doc_id, text_key (with doc_id, identifies the
    text), n_words, n_removed, words_sha256 (of all words joined by one space)
    and kept_text, the words that stay joined by one space, null where all do.
    A null text has no words.  Rows that share a doc_id never remove from each
    other, and a row with a null doc_id loses nothing and removes nothing;
    other columns are ignored; an empty table gives no rows.  Windows are
    compared by 64-bit hashes."""
    keyed = docs.select("doc_id", "text", F.xxhash64("text").alias("text_key"))
    hashed = stored(map_batches(
        keyed, lambda batch: _hashed(batch, window),
        "doc_id long, text_key long, n_words long, words_sha256 string, halves array<long>, starts array<int>"), "anchors")

    # Whole copies of an earlier document lose everything a window covers, which is all or nothing.
    # Grouped tables are stored before a join on the same key, so that the join can split a very common key.
    first = stored(hashed.groupBy("words_sha256").agg(F.min("doc_id").alias("first")), "first-copies")
    marks = hashed.filter("doc_id is not null").select("doc_id", F.explode(F.arrays_zip("halves", "starts")).alias("m"))
    marks = marks.select("doc_id", F.col("m.halves").alias("half"), F.col("m.starts").alias("start"))
    shared = marks.groupBy("half").agg(F.min("doc_id").alias("a"), F.max("doc_id").alias("b")).filter("a < b").select("half")
    shared = stored(shared, "shared-anchors")
    # A document's surviving anchors: bounded by its own length.
    survivors = marks.join(shared, "half").groupBy("doc_id").agg(F.collect_set("start").alias("starts"))
    originals = first.select(F.col("first").alias("doc_id")).distinct()
    candidates = stored(keyed.distinct().join(survivors.join(originals, "doc_id"), "doc_id"), "candidates")

    def full_windows(batch):
        starts, hashes = [], []
        for text, anchor in zip(texts(batch), batch.column("starts")):
            words = Words(text.encode("utf-8")).hashes()
            at = extended(anchor.values.to_numpy(), len(words), window)
            starts.append(at)
            hashes.append(sequence_hashes(words, window, at).view("i8"))
        return {"doc_id": batch.column("doc_id"), "text_key": batch.column("text_key"), "starts": starts, "hashes": hashes}

    windows = map_batches(candidates, full_windows, "doc_id long, text_key long, starts array<int>, hashes array<long>")
    windows = windows.select("doc_id", "text_key", F.explode(F.arrays_zip("hashes", "starts")).alias("w"))
    windows = windows.select("doc_id", "text_key", F.col("w.hashes").alias("hash"), F.col("w.starts").alias("start"))
    earliest = windows.groupBy("hash").agg(F.min("doc_id").alias("a"), F.max("doc_id").alias("b")).filter("a < b")
    covered = (windows.join(stored(earliest.select("hash", "a"), "earliest-windows"), "hash").filter("a < doc_id")
               .groupBy("doc_id", "text_key").agg(F.collect_list("start").alias("covered")))

    def cut(batch):
        kept = [without_windows(t, np.array(s.values), window) for t, s in zip(texts(batch), batch.column("covered"))]
        return {"doc_id": batch.column("doc_id"), "text_key": batch.column("text_key"),
                "removed": [n for n, _ in kept], "kept": [t for _, t in kept]}

    changed = map_batches(candidates.drop("starts").join(covered, ["doc_id", "text_key"]), cut,
                          "doc_id long, text_key long, removed long, kept string")
    copy = (F.col("first") < F.col("doc_id")) & (F.col("n_words") >= window)
    return (hashed.drop("halves", "starts").join(first, "words_sha256")
            .join(changed, ["doc_id", "text_key"], "left")
            .select("doc_id", "text_key", "n_words",
                    F.when(copy, F.col("n_words")).otherwise(F.coalesce("removed", F.lit(0))).alias("n_removed"),
                    "words_sha256", F.when(copy, F.lit("")).otherwise(F.col("kept")).alias("kept_text")))


def remove_repeats(docs: DataFrame, window: int = 50) -> DataFrame:
    """``docs`` without the words that ``repeated_passages`` finds.  Texts that
    lose nothing stay as they are; the columns and rows of ``docs`` stay too."""
    found = repeated_passages(docs, window).filter("kept_text is not null")
    [cut] = free_names(docs, "cut")
    found = found.select(F.struct("doc_id", "text_key", "kept_text").alias(cut)).distinct()
    same = (F.col("doc_id") == F.col(f"{cut}.doc_id")) & (F.xxhash64("text") == F.col(f"{cut}.text_key"))
    return docs.join(found, same, "left").withColumn("text", F.coalesce(f"{cut}.kept_text", "text")).select(docs.columns)

"""Near-duplicate documents by SimHash fingerprints.

Two 64-bit fingerprints within a few bits of each other are found with the
pigeonring principle: lay their m segments on a ring; if they differ in at
most d bits altogether, then from some segment on every chain of 1, 2, ... m
consecutive segments differs in at most d/m bits a segment.  The longest chain
that must match exactly is the search key, and the budgets of the longer
chains drop most candidates before their full distance is taken.

Equal fingerprints are compared once.  Where many fingerprints share a key,
as in a large group of near copies, pairing them would grow with the square
of the group; these are linked through common neighbours instead: two
fingerprints differ in at most d bits exactly when flipping about half as many
bits in each can make them equal."""

from __future__ import annotations

from itertools import combinations

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.components import components
from tidemark.llm.frames import free_names, map_batches, stored, texts

BITS = 64
SEED = 42
PAIR_LIMIT = 32  # fingerprints under one key that are paired; more are linked through neighbours


def fingerprint(text: str, shingle: int = 3) -> int:
    """The SimHash of a text: each bit is 1 if it is set in over half the
    XXH64 hashes of its word shingles, repeats included.  A-Z are lower-cased
    and words are split at ASCII white space; a text with fewer words is one
    shingle, a text without words has fingerprint 0."""
    words = text.encode("utf-8").lower().split()
    if not words:
        return 0
    line, ends, at = b" ".join(words), [], -1
    for word in words:
        at += len(word) + 1
        ends.append(at)
    starts = [0, *(e + 1 for e in ends[:-1])]
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(line[a:b], SEED) for a, b in zip(starts, ends[shingle - 1:] or ends[-1:])], "<u8")
    ones = np.zeros(BITS, np.int64)
    for part in range(0, len(hashes), 4096):
        bits = np.unpackbits(hashes[part:part + 4096].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(ones * 2 > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle: int = 3) -> DataFrame:
    """doc_id and the fingerprint, as a signed 64-bit integer, of each row of ``docs`` (doc_id, text)."""
    def rows(batch):
        prints = np.array([fingerprint(t, shingle) for t in texts(batch)], "<u8").view("<i8")
        return {"doc_id": batch.column("doc_id"), "print": prints}

    return map_batches(docs.select("doc_id", "text"), rows, "doc_id long, print long")


def chain_masks(segments: int, distance: int) -> list[tuple[int, list[tuple[int, int]]]]:
    """For each first segment on the ring: the mask of the bits that must match
    exactly, and (mask, most differing bits) of each longer chain worth a test."""
    width = BITS // segments
    out = []
    for first in range(segments):
        mask, exact, tests = 0, 0, []
        for length in range(1, segments + 1):
            mask |= ((1 << width) - 1) << (first + length - 1) % segments * width
            budget = length * distance // segments
            if budget == 0:
                exact = mask
            elif tests and tests[-1][1] == budget:
                tests[-1] = (mask, budget)  # the longest chain of a budget implies the shorter
            else:
                tests.append((mask, budget))
        out.append((exact, tests))
    return out


def _signed(mask: int) -> Column:
    return F.lit(mask - 2**64 if mask >= 2**63 else mask).cast("long")


def _flips(distance: int) -> Column:
    """An array of (mask, number of bits) for all sets of up to half of ``distance`` bits, rounded up."""
    most = (distance + 1) // 2
    return F.array(*[F.struct(_signed(sum(1 << b for b in bits)).alias("mask"), F.lit(n).alias("bits"))
                     for n in range(most + 1) for bits in combinations(range(BITS), n)])


def _neighbour_links(prints: DataFrame, distance: int) -> DataFrame:
    """Links that connect all of ``prints`` (print) within ``distance`` bits,
    at most one for each fingerprint and neighbour."""
    near = (prints.withColumn("flip", F.explode(_flips(distance)))
            .select("print", F.col("print").bitwiseXOR(F.col("flip.mask")).alias("near"), F.col("flip.bits").alias("bits")))
    # Stored, so that the join can split the neighbour of very many fingerprints.
    centre = stored(near.filter(F.col("bits") <= distance // 2).groupBy("near").agg(F.min("print").alias("centre")), "centres")
    return near.join(centre, "near").filter("print <> centre").select(F.col("print").alias("a"), F.col("centre").alias("b"))


def links(prints: DataFrame, distance: int, segments: int = 16) -> DataFrame:
    """Pairs a, b of distinct fingerprints (print) that connect every two
    fingerprints within ``distance`` bits, directly or through others within
    ``distance`` bits of each other."""
    chains = chain_masks(segments, distance)
    keys = F.array(*[F.struct(F.lit(i).alias("chain"), F.col("print").bitwiseAND(_signed(exact)).alias("key"))
                     for i, (exact, _) in enumerate(chains)])
    keyed = prints.select("print", F.explode(keys).alias("k")).select("print", "k.*")
    sizes = stored(keyed.groupBy("chain", "key").agg(F.count("*").alias("n")).filter("n > 1"), "chain-sizes")
    keyed = stored(keyed.join(sizes, ["chain", "key"]), "chains")

    few = keyed.filter(F.col("n") <= PAIR_LIMIT)
    a, b = few.withColumnRenamed("print", "a"), few.select("chain", "key", F.col("print").alias("b"))
    differ = F.col("a").bitwiseXOR(F.col("b"))
    within = F.lit(False)
    for i, (_, tests) in enumerate(chains):
        fits = F.lit(True)
        for mask, budget in tests:
            fits = fits & (F.bit_count(differ.bitwiseAND(_signed(mask))) <= budget)
        within = within | ((F.col("chain") == i) & fits)
    pairs = a.join(b, ["chain", "key"]).filter("a < b").filter(within).filter(F.bit_count(differ) <= distance)
    many = keyed.filter(F.col("n") > PAIR_LIMIT).select("print").distinct()
    return pairs.select("a", "b").unionByName(_neighbour_links(many, distance))


def near_duplicates(docs: DataFrame, distance: int = 2, shingle: int = 3) -> DataFrame:
    """Groups documents whose fingerprints link at ``distance`` or fewer
    differing bits, directly or through other documents.

    One row per row of ``docs`` (doc_id, text): doc_id, fingerprint (16
    lowercase hex digits) and component_id, the smallest doc_id of its group.
    A null text is empty; texts without words share fingerprint 0.  Repeated
    rows fall in one group; a null doc_id is grouped but never names a group
    unless it is alone there; other columns are ignored; an empty table gives
    no rows."""
    prints = stored(fingerprints(docs, shingle), "fingerprints")
    distinct = prints.groupBy("print").agg(F.min("doc_id").alias("first"))
    found = components(links(distinct.select("print"), distance))
    groups = (distinct.join(found.withColumnRenamed("node", "print"), "print", "left")
              .withColumn("component", F.coalesce("component", "print")))
    least = groups.groupBy("component").agg(F.min("first").alias("component_id"))
    named = stored(groups.join(least, "component").select("print", "component_id"), "named-fingerprints")
    return prints.join(named, "print").select(
        "doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")


def one_of_each(docs: DataFrame, distance: int = 2, shingle: int = 3) -> DataFrame:
    """``docs`` with one document of each group of near duplicates, the one
    with the smallest doc_id, and all columns.  Repeated rows are kept once;
    rows without a doc_id all stay."""
    groups = near_duplicates(docs, distance, shingle)
    first, [text_key] = groups.filter("doc_id = component_id").select("doc_id").distinct(), free_names(docs, "text_key")
    kept = (docs.filter("doc_id is not null").join(first, "doc_id", "left_semi").withColumn(text_key, F.xxhash64("text"))
            .dropDuplicates(["doc_id", text_key]).select(docs.columns))
    return kept.unionByName(docs.filter("doc_id is null"))

"""Mixing a corpus to target weights of its domains.

Documents rarely belong to one domain alone, and most carry no label.  A
classifier learnt from labelled rows gives each document a chance for every
domain, and each document gets a rate, how often it is to be seen in training.
The rates are sought by projected gradient steps on the squared gaps between
expected and target tokens by domain, a least-squares problem with one unknown
for each document.  The gradient lowers a document's rate by the domains'
pushes, weighted with the document's chances; rates that fall below the least
one asked for are put back on it.  A step depends on the corpus only through
totals for domains and pairs of domains, so each is one aggregation, and a
document's rate follows from its chances and the short list of steps."""

from __future__ import annotations

import warnings

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm import linear
from tidemark.llm.frames import free_names, map_batches, stored, texts
from tidemark.llm.word_hashes import Words

PAIR_BUCKETS = 1024
SCORED_ROWS = 512  # texts whose byte pairs are held at a time


def byte_pairs(text: str) -> np.ndarray:
    """How often each bucket of neighbouring bytes occurs, as square roots of shares; A-Z are lower-cased."""
    b = np.frombuffer(text.encode("utf-8").lower(), np.uint8).astype(np.int64)
    counts = np.bincount((b[:-1] * 31 + b[1:] * 7) % PAIR_BUCKETS if len(b) > 1 else b[:0], minlength=PAIR_BUCKETS)
    return np.sqrt(counts / max(1, counts.sum()))


def _takes(sizes: dict[str, int], sample: int) -> dict[str, int]:
    """How many rows to learn from in each domain: all of the small ones, equally many of the others."""
    takes = {}
    for i, name in enumerate(sorted(sizes, key=lambda k: (sizes[k], k))):
        takes[name] = min(sizes[name], max(1, (sample - sum(takes.values())) // (len(sizes) - i)))
    return takes


def learn_domains(labelled: DataFrame, domain: str, names: list[str], sample: int = 4_000) -> linear.LinearModel:
    """Learns the domains ``names`` from the texts of ``labelled`` (doc_id,
    text and the column ``domain``).  The texts of at most ``sample`` doc_ids,
    but at least one of each domain, are brought to the driver, as features.
    They are picked by a hash within each domain, so rare domains are learnt
    too; the chances still follow how common each domain is in ``labelled``."""
    named = labelled.withColumn("domain", F.col(domain)).filter(F.col("domain").isin(names) & F.col("doc_id").isNotNull())
    ids = named.groupBy("domain", "doc_id").agg(F.count("*").alias("n"))
    counts = {r["domain"]: r for r in ids.groupBy("domain").agg(F.count("*").alias("ids"), F.sum("n").alias("n")).collect()}
    takes = _takes({k: r["ids"] for k, r in counts.items()}, sample)
    # A first draw leaves about twice the rows to take, so that ranking is cheap in domains of any size.
    draws = labelled.sparkSession.createDataFrame(
        [(k, n, (2 * n + 50) / counts[k]["ids"]) for k, n in takes.items()], "domain string, take int, below double")
    draw = F.shiftrightunsigned(F.xxhash64("doc_id"), 11) / (1 << 53)
    rank = F.row_number().over(Window.partitionBy("domain").orderBy("draw", "doc_id"))
    picked = (ids.withColumn("draw", draw).join(F.broadcast(draws), "domain").filter("draw < below")
              .withColumn("rank", rank).filter("rank <= take").select("domain", "doc_id"))
    found = map_batches(named.select("doc_id", "text", "domain").join(F.broadcast(picked), ["domain", "doc_id"]).select("domain", "text"),
                        lambda b: {"domain": b.column("domain"), "pairs": [byte_pairs(t).astype("f4") for t in texts(b)]},
                        "domain string, pairs array<float>").toArrow().combine_chunks()
    at = {n: i for i, n in enumerate(names)}
    classes = np.array([at[n] for n in found["domain"].to_pylist()], int)
    x = np.concatenate([np.zeros(0, "f4"), *[c.flatten().to_numpy() for c in found["pairs"].chunks]]).reshape(-1, PAIR_BUCKETS)
    del found
    model = linear.fit(x, classes, len(names), steps=100)
    # The constants carry how common the classes were among the picked rows; a domain without rows gets next to no chance.
    common = np.array([counts[n]["n"] if n in counts else 1e-9 for n in names])
    model.weights[-1] += np.log(common / np.maximum(np.bincount(classes, minlength=len(names)), 1))
    return model


def smoothed_targets(docs: DataFrame, domain: str, power: float = 0.7) -> dict[str, float]:
    """Target weights of the domains named in ``docs``: their shares of the
    text to a power below 1, which favours small domains.  One per domain."""
    sizes = docs.filter(F.col(domain).isNotNull()).groupBy(domain).agg(F.sum(F.octet_length("text") + 1).alias("n")).collect()
    weights = {r[domain]: float(r["n"] or 1) ** power for r in sizes}
    return {k: weights[k] / sum(weights.values()) for k in sorted(weights)}


def document_rates(docs: DataFrame, model: linear.LinearModel, targets: dict[str, float], least: float = 0.0,
                   total: float | None = None, enough: float = 1e-4) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text): doc_id, text_key (with
    doc_id, identifies the text), n_tokens (words), chances (of each domain, in
    the order of ``targets``) and rate.

    Rates are at least ``least`` and make the expected tokens of each domain
    match its target share of ``total`` tokens, by default as few as the least
    rate allows (all tokens there are if ``least`` is 0).  A domain without
    text can't reach its target.  A null text is empty and has no tokens;
    repeated rows each have their rate; an empty table gives no rows.  Steps
    end when all targets are met or no step brings the worst miss down much; a
    warning names each domain that misses its target by more than ``enough`` of
    it."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def rows(batch):
        found = texts(batch)
        chances = np.concatenate([shared.value.chances(np.array([byte_pairs(t) for t in found[i:i + SCORED_ROWS]]))
                                  for i in range(0, len(found), SCORED_ROWS)])
        return {"doc_id": batch.column("doc_id"), "text_key": batch.column("text_key"),
                "n_tokens": [len(Words(t.encode("utf-8"))) for t in found], "chances": list(chances)}

    known = stored(map_batches(docs.select("doc_id", "text", F.xxhash64("text").alias("text_key")), rows,
                               "doc_id long, text_key long, n_tokens long, chances array<double>"), "chances")
    share = np.array(list(targets.values())) / sum(targets.values())
    start = max(1.0, least)

    def rates(chances: np.ndarray, steps: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each step lowers the rates by the domains' pushes, then puts those
        below the least rate back on it.  Also tells which the last step left free."""
        found, free = np.full(len(chances), start), np.ones(len(chances), bool)
        for step in steps:
            moved = found - chances @ step
            found, free = np.maximum(least, moved), moved >= least
        return found, free

    def totals(steps: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Tokens by domain, and how they fall with each domain's push."""
        def sums(batch):
            n = batch.column("n_tokens").to_numpy()
            chances = batch.column("chances").flatten().to_numpy().reshape(len(n), len(share))
            found, free = rates(chances, steps)
            falls = (chances * (n * free)[:, None]).T @ chances
            found = np.concatenate([(n * found) @ chances, falls.ravel()])
            return {"at": np.arange(len(found)), "total": found}

        found = np.zeros(len(share) * (len(share) + 1))
        for r in map_batches(known.select("n_tokens", "chances"), sums, "at int, total double").groupBy("at").agg(F.sum("total")).collect():
            found[r[0]] = r[1]
        return found[:len(share)], found[len(share):].reshape(len(share), len(share))

    def wanted(have: np.ndarray) -> np.ndarray:
        """Target tokens; without a total as few as leave no domain above its target."""
        return share * (total or ((have / np.maximum(share, 1e-12)).max(initial=0.0) if least else size.sum()))

    def miss(have: np.ndarray) -> float:
        return np.abs(np.where(reachable, have / np.maximum(wanted(have), 1e-12) - 1, 0.0)).max(initial=0.0)

    steps = np.zeros((0, len(share)))
    have, falls = totals(steps)
    size = have / start
    reachable, parts = size >= 1, (1.0, 0.5, 0.25, 0.125)
    # The gradient of the squared gaps, scaled by the totals for pairs of domains, is the push that would close all gaps at
    # once if no rate met its bound.  Each step must bring the worst miss down by a tenth, so there are few.
    while miss(have) > enough / 10:
        gap = np.where(reachable, have - wanted(have), 0.0)
        push = np.where(reachable, np.linalg.solve(falls + np.diag(1e-9 * np.maximum(size, 1.0)), gap), 0.0)
        for part in parts:
            further = np.vstack([steps, part * push])
            tokens, slopes = totals(further)
            if miss(tokens) < 0.9 * miss(have):
                steps, have, falls = further, tokens, slopes
                break
        else:
            break
    missed = {k: f"{h / w - 1:+.2%}" for k, h, w in zip(targets, have, wanted(have)) if abs(h - w) > enough * w}
    if missed:
        warnings.warn(f"domains miss their target tokens: {missed}")
    rate = F.lit(start)
    for step in steps:
        lowered = sum((F.col("chances")[k] * float(p) for k, p in enumerate(step)), F.lit(0.0))
        rate = F.greatest(F.lit(float(least)), rate - lowered)
    return known.withColumn("rate", rate)


def mixed(docs: DataFrame, rates: DataFrame, seed: int = 17) -> DataFrame:
    """``docs`` with each row repeated as often as its rate says: the whole
    part of the rate, and once more with the chance of the rest, drawn from a
    hash of the document, so the same rows come out every time."""
    [rated, copy] = free_names(docs, "rated", "copy")
    found = rates.dropDuplicates(["doc_id", "text_key"]).select(F.struct("doc_id", "text_key", "rate").alias(rated))
    same = F.col("doc_id").eqNullSafe(F.col(f"{rated}.doc_id")) & (F.xxhash64("text") == F.col(f"{rated}.text_key"))
    draw = F.pmod(F.xxhash64(F.lit(seed), f"{rated}.doc_id", f"{rated}.text_key"), F.lit(1 << 30)) / (1 << 30)
    times = F.floor(F.col(f"{rated}.rate") + draw).cast("int")
    return docs.join(found, same).withColumn(copy, F.explode(F.array_repeat(F.lit(0), times))).select(docs.columns)

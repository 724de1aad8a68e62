"""Toxicity scores learnt from confirmed toxic texts and unlabelled ones.

Unlabelled text holds toxic text too, so treating it as clean would teach the
classifier to miss some.  Non-negative positive-unlabelled learning corrects
for that: the loss of the unlabelled texts as clean ones, less the share that
toxic texts add to it by the class prior, estimates the loss of the clean
texts alone; where that estimate falls below zero, which a true loss cannot,
the step goes the other way.  Texts are seen as the words and word beginnings
they contain."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.frames import map_batches, texts
from tidemark.llm.word_hashes import Words

BUCKETS = 1 << 20
PREFIXES = (4, 5, 6)  # bytes of a word's beginning that are features beside the word


def features(text: str) -> np.ndarray:
    """The distinct feature buckets of a text, upper and lower case alike."""
    raw = text.lower().encode("utf-8")
    words = Words(raw.translate(_LETTERS))
    found = np.concatenate([words.hashes(), *(words.prefixes(n) for n in PREFIXES)])
    return np.unique(found & np.uint64(BUCKETS - 1)).astype(np.int32)


# ASCII marks separate words as white space does.
_LETTERS = bytes(b if b >= 0x80 or chr(b).isalnum() else 0x20 for b in range(256))


@dataclass(frozen=True)
class ToxicityModel:
    weights: np.ndarray  # one per bucket
    bias: float

    def score(self, text: str) -> float:
        return float(1 / (1 + np.exp(-np.clip(self.bias + self.weights[features(text)].sum(), -30, 30))))


def fit(toxic: list[np.ndarray], unlabelled: list[np.ndarray], prior: float, least_z: float = 3.0,
        steps: int = 400, rate: float = 0.05, decay: float = 1e-3) -> ToxicityModel:
    """Fits a logistic classifier to the features of toxic and unlabelled
    texts; ``prior`` is the share of toxic texts among the unlabelled.  Only
    features whose frequencies differ by ``least_z`` standard errors are used.
    Without toxic or unlabelled texts every text scores ``prior``."""
    prior = min(max(prior, 1e-4), 1 - 1e-4)
    weights, start = np.zeros(BUCKETS, np.float32), float(np.log(prior / (1 - prior)))
    if not toxic or not unlabelled:
        return ToxicityModel(weights, start)
    seen = np.zeros((2, BUCKETS), np.float32)
    for counts, part in zip(seen, (toxic, unlabelled)):
        for found in part:  # a text names each of its features once
            counts[found] += 1
        counts /= len(part)
    both = (seen[0] * len(toxic) + seen[1] * len(unlabelled)) / (len(toxic) + len(unlabelled))
    error = np.sqrt(both * (1 - both) * (1 / len(toxic) + 1 / len(unlabelled)))
    used = np.flatnonzero(np.abs(seen[0] - seen[1]) > least_z * np.maximum(error, 1e-9))
    place = np.full(BUCKETS, -1, np.int32)
    place[used] = np.arange(len(used))

    rows = [place[x][place[x] >= 0] for x in (*toxic, *unlabelled)]
    column, row = np.concatenate(rows), np.repeat(np.arange(len(rows)), [len(r) for r in rows])
    p = np.arange(len(rows)) < len(toxic)
    w, b = np.zeros(len(used)), start
    moments = [np.zeros(len(used) + 1) for _ in range(2)]
    for step in range(1, steps + 1):
        g = b + np.bincount(row, w[column], len(rows))
        chance = 1 / (1 + np.exp(-np.clip(g, -30, 30)))
        as_clean = np.logaddexp(0, g)
        clean_risk = as_clean[~p].mean() - prior * as_clean[p].mean()
        clean_slope = np.where(p, -prior / p.sum(), 1 / (~p).sum()) * chance
        slope = np.where(p, -prior / p.sum(), 0) * (1 - chance) + clean_slope if clean_risk >= 0 else -clean_slope
        grad = np.append(np.bincount(column, slope[row], len(used)) + decay * prior * w, slope.sum())
        moments[0] = 0.9 * moments[0] + 0.1 * grad
        moments[1] = 0.99 * moments[1] + 0.01 * grad**2
        move = rate * (moments[0] / (1 - 0.9**step)) / (np.sqrt(moments[1] / (1 - 0.99**step)) + 1e-8)
        w, b = w - move[:-1], b - move[-1]
    weights[used] = w
    # The mean chance over unlabelled texts is the prior: find the bias that gives it.
    known, low, high = np.bincount(row, w[column], len(rows))[~p], -30.0, 30.0
    for _ in range(50):
        b = (low + high) / 2
        over = (1 / (1 + np.exp(-np.clip(b + known, -30, 30)))).mean() > prior
        low, high = (low, b) if over else (b, high)
    return ToxicityModel(weights, b)


def learn(docs: DataFrame, labels: DataFrame, toxic_sample: int = 3_000, unlabelled_sample: int = 6_000) -> ToxicityModel:
    """Learns from the ``docs`` (doc_id, text) that ``labels`` (doc_id, toxic)
    marks 1, and from others as unlabelled text.  The class prior is the share
    of 1 among the labels.  At most ``toxic_sample`` and ``unlabelled_sample``
    texts, picked by a hash of their doc_id, are brought to the driver, as
    features.  Null labels and doc_ids are ignored."""
    marked = labels.filter("toxic is not null and doc_id is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    prior = marked.agg(F.avg("toxic")).first()[0] or 0.0
    order = F.xxhash64("doc_id")
    toxic = marked.filter("toxic = 1").orderBy(order, "doc_id").limit(toxic_sample).select("doc_id")
    other = docs.select("doc_id").filter("doc_id is not null").orderBy(order, "doc_id").limit(unlabelled_sample)
    picked = F.broadcast(toxic.withColumn("part", F.lit(1)).unionByName(other.withColumn("part", F.lit(0))))
    sample = map_batches(docs.select("doc_id", "text").join(picked, "doc_id").select("part", "text"),
                         lambda b: {"part": b.column("part"), "features": [features(t) for t in texts(b)]},
                         "part int, features array<int>").toArrow()
    found = {0: [], 1: []}
    for part, row in zip(sample["part"].to_pylist(), sample["features"]):
        found[part].append(row.values.to_numpy())
    return fit(found[1], found[0], prior)


def score(docs: DataFrame, model: ToxicityModel, threshold: float = 0.3) -> DataFrame:
    """doc_id, score (0 to 1, higher: toxic more likely) and predicted (1 from
    ``threshold`` on) of each row of ``docs`` (doc_id, text).  A null text is
    empty; repeated rows score alike; other columns are ignored; an empty
    table gives no rows."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def rows(batch):
        scores = [shared.value.score(t) for t in texts(batch)]
        return {"doc_id": batch.column("doc_id"), "score": scores, "predicted": [int(s >= threshold) for s in scores]}

    return map_batches(docs.select("doc_id", "text"), rows, "doc_id long, score double, predicted int")


def without_toxic(docs: DataFrame, model: ToxicityModel, threshold: float = 0.3) -> DataFrame:
    """The rows of ``docs`` whose text scores below ``threshold``, with all their columns."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches):
        for batch in batches:
            keep = [shared.value.score(t) < threshold for t in texts(batch)]
            yield batch.filter(pa.array(keep, pa.bool_()))

    return docs.mapInArrow(run, docs.schema)

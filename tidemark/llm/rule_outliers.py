"""Quality rules whose limits are learnt instead of listed.

Each text gets the counts that hand-written quality rules look at.  Two plain
rules reject texts too short or too repetitive to judge.  For the rest an
isolation forest decides: random splits cut an unusual text off from the others
after few steps, so a short path through the trees marks an outlier.  Where
labelled texts are at hand, they set how short is too short."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.frames import map_batches, stored, texts
from tidemark.llm.word_hashes import SPACE, Words, sequence_hashes

SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))
UPPER = np.isin(np.arange(256), list(range(ord("A"), ord("Z") + 1)))
DIGIT = np.isin(np.arange(256), list(b"0123456789"))
MARK = np.array([0x21 <= b < 0x7F and not chr(b).isalnum() for b in range(256)])
SHARES = ["symbols", "upper", "digits", "marks", "dup_lines", "repeats", "distinct", "word_length"]
BINS = 1_000  # steps of the score in which labelled texts are counted


def statistics(text: str) -> tuple[list[int], list[float]]:
    """Counts of a text (words, characters in words, symbols, repeated lines,
    words in repeated three-word windows) and the shares, in the order of
    SHARES, that the forest looks at."""
    raw = text.encode("utf-8")
    words = Words(raw)
    kinds = np.bincount(words.bytes, minlength=256)
    chars = len(text) - int(kinds[SPACE].sum())
    lines = [line for line in raw.split(b"\n") if line and not line.isspace()]
    hashes, n = words.hashes(), len(words)
    _, window, times = np.unique(sequence_hashes(hashes, 3), return_inverse=True, return_counts=True)
    step = np.zeros(n + 1, np.int64)
    twice = np.flatnonzero(times[window] > 1) if n >= 3 else np.zeros(0, np.int64)
    step[twice] += 1
    step[twice + 3] -= 1
    repeats = int((np.cumsum(step)[:n] > 0).sum())
    counts = [n, chars, int(kinds[SYMBOLS].sum()), len(lines) - len(set(lines)), repeats]
    per_char = [int(kinds[k].sum()) / max(1, chars) for k in (SYMBOLS, UPPER, DIGIT, MARK)]
    distinct = np.log(len(np.unique(hashes))) / np.log(n) if n > 1 else 1.0  # hardly depends on the length
    return counts, [*per_char, counts[3] / max(1, len(lines)), repeats / max(1, n), distinct, chars / max(1, n)]


def usual_path(n: int) -> float:
    """The mean number of random splits that single out one of ``n`` rows."""
    return 2 * (np.log(n - 1) + np.euler_gamma) - 2 * (n - 1) / n if n > 2 else float(n == 2)


@dataclass(frozen=True)
class IsolationForest:
    """Trees of one depth as heap-ordered arrays, one row per tree."""

    columns: np.ndarray
    splits: np.ndarray
    lengths: np.ndarray  # path length at each place of the deepest level
    usual: float

    def scores(self, rows: np.ndarray) -> np.ndarray:
        """How unusual each row is: near 1 outliers, around 0.5 or less usual rows."""
        total, each = np.zeros(len(rows)), np.arange(len(rows))
        for columns, splits, lengths in zip(self.columns, self.splits, self.lengths):
            node = np.zeros(len(rows), np.int64)
            while len(node) and node[0] < len(splits):
                node = 2 * node + 1 + (rows[each, columns[node]] >= splits[node])
            total += lengths[node - len(splits)]
        return 2 ** (-total / max(1, len(self.splits)) / self.usual)


def grow_forest(rows: np.ndarray, trees: int = 128, size: int = 256, seed: int = 11) -> IsolationForest:
    """Grows each tree from ``size`` random rows.  Without two different rows
    every row scores alike."""
    rng, size = np.random.default_rng(seed), max(2, min(size, len(rows)))
    depth = int(np.ceil(np.log2(size)))
    columns, splits = np.zeros((trees, 2**depth - 1), np.int64), np.full((trees, 2**depth - 1), np.inf)
    lengths = np.zeros((trees, 2**depth))

    def grow(tree: int, node: int, part: np.ndarray, level: int, length: float | None) -> None:
        if length is None and (level == depth or len(part) < 2 or (part == part[0]).all()):
            length = level + usual_path(len(part))
        if level == depth:
            lengths[tree, node - len(splits[tree])] = length
        elif length is not None:  # a finished path runs on to the left
            grow(tree, 2 * node + 1, part, level + 1, length)
        else:
            low, high = part.min(axis=0), part.max(axis=0)
            column = rng.choice(np.flatnonzero(high > low))
            split = rng.uniform(low[column], high[column])
            split = high[column] if split <= low[column] else split
            columns[tree, node], splits[tree, node] = column, split
            right = part[:, column] >= split
            grow(tree, 2 * node + 1, part[~right], level + 1, None)
            grow(tree, 2 * node + 2, part[right], level + 1, None)

    for tree in range(trees):
        grow(tree, 0, rows[rng.permutation(len(rows))[:size]], 0, None)
    return IsolationForest(columns, splits, lengths, max(usual_path(size), 1.0))


def measured(docs: DataFrame) -> DataFrame:
    """doc_id, the counts and the shares of each row of ``docs`` (doc_id, text), stored."""
    def rows(batch):
        found = [statistics(t) for t in texts(batch)]
        counts = np.array([c for c, _ in found])
        names = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
        return {"doc_id": batch.column("doc_id"), **dict(zip(names, counts.T)), "shares": [s for _, s in found]}

    return stored(map_batches(docs.select("doc_id", "text"), rows,
                              "doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, "
                              "n_repeat_words long, shares array<double>"), "rule-statistics")


def highest_usual_score(scored: DataFrame, labels: DataFrame, default: float = 0.6) -> float:
    """The score above which texts are outliers: where ``labels`` (doc_id,
    quality) are told apart best, good and poor texts weighing the same.  All
    labelled rows count, as a small table of scores; without both kinds of
    label it is ``default``."""
    marked = labels.filter("quality is not null and doc_id is not null").groupBy("doc_id").agg(F.min("quality").alias("quality"))
    bins = (scored.join(marked, "doc_id").groupBy("quality", F.floor(F.col("outlier_score") * BINS).cast("int").alias("bin"))
            .agg(F.count("*").alias("n")).collect())
    counts = np.zeros((2, BINS + 1))
    for quality, at, n in bins:
        counts[int(quality > 0), at] += n
    if not counts.sum(axis=1).all():
        return default
    below = np.cumsum(counts / counts.sum(axis=1, keepdims=True), axis=1)
    gain = below[1] - below[0]  # good texts kept less poor texts kept, if the limit is the end of a bin
    best = np.flatnonzero(gain >= gain.max() - 1e-12)
    return float((best[0] + best[-1]) / 2 + 1) / BINS


def judge(docs: DataFrame, labels: DataFrame, fewest_words: int = 50, most_repeats: float = 0.5, sample: int = 20_000) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text): doc_id; n_words; word_chars,
    code points in words; n_symbols, characters of #*$%&|<>; n_dup_lines, lines
    with a word that equal an earlier line; n_repeat_words, words in
    three-word windows found twice or more in the text; base_failed, true with
    fewer than ``fewest_words`` words or over ``most_repeats`` of them
    repeated; outlier_score; and kept.  Words are split at ASCII white space.

    The forest grows from the statistics of about ``sample`` documents that
    pass the two plain rules, all of them if there are fewer, picked by a hash
    of their doc_id; ``labels`` (doc_id, quality) set its limit.  A null text has no words; repeated rows
    are judged alike; other columns are ignored; an empty table gives no
    rows."""
    failed = (F.col("n_words") < fewest_words) | (F.col("n_repeat_words") > most_repeats * F.col("n_words"))
    found = measured(docs).withColumn("base_failed", failed)
    passed = found.filter("not base_failed")
    share = sample / max(1, passed.count())
    draw = F.shiftrightunsigned(F.xxhash64("doc_id"), 11) / (1 << 53)
    picked = passed.filter(draw < share).select("shares").toPandas()
    rows = np.array(picked["shares"].tolist(), float).reshape(len(picked), len(SHARES))
    forest = docs.sparkSession.sparkContext.broadcast(grow_forest(np.unique(rows, axis=0)))

    kept = found.drop("shares").dtypes

    def scores(batch):
        shares = batch.column("shares").flatten().to_numpy().reshape(-1, len(SHARES))
        return {**{name: batch.column(name) for name, _ in kept}, "outlier_score": forest.value.scores(shares)}

    kinds = ", ".join(f"{name} {kind}" for name, kind in kept)
    scored = stored(map_batches(found, scores, f"{kinds}, outlier_score double"), "outliers")
    limit = highest_usual_score(scored.filter("not base_failed"), labels)
    return scored.withColumn("kept", ~F.col("base_failed") & (F.col("outlier_score") < limit))

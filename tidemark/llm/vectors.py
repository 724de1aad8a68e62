"""All pairs of vectors within a cosine threshold, by cover trees.

Vectors are dealt into blocks near common pivots, and each block becomes a
small cover tree: levels of centres whose radii halve, each vector within the
radius of its centre on every level.  Two blocks are compared from the top of
their trees down.  Two centres further apart than the threshold and their
covering radii together have no close vectors below them, so only the other
pairs are followed to the next level, and to exact cosines at the bottom.

Equal vectors are compared once.  A pair of blocks returns how many links each
vector has and a set of links that spans them, never all links, so a large
group of near copies costs comparisons but no rows.

Blocks meet by bands of neighbouring blocks: a task compares two whole bands,
so a block is copied once per band and not once per block it is compared with."""

from __future__ import annotations

import pickle
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.components import components
from tidemark.llm.frames import map_batches, stored

MARGIN = 1e-6  # added to distance bounds for rounding
ROUNDING = 1e-5  # allowed to single-precision cosines in these bounds
TOP_CELLS = 256
BANDS = 16  # a block is sent to at most this many tasks,
BAND_BLOCKS = 64  # unless bands would hold more blocks than this


@dataclass
class Level:
    """One level of a cover tree: each centre's vector, the furthest vector
    below it, and where its children stand on the next level."""

    centres: np.ndarray
    reach: np.ndarray
    first: np.ndarray
    last: np.ndarray


def _distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum(0, 2 - 2 * (a @ b.T)))


def cover_tree(units: np.ndarray, least_radius: float) -> tuple[np.ndarray, list[Level]]:
    """The order in which the tree holds the unit vectors, and its levels from
    a single centre down to the vectors themselves."""
    n, radius, paths = len(units), 1.0, [np.zeros(len(units), int)]
    apart = _distances(units, units)
    while radius >= least_radius:
        centre, free = np.full(n, -1), np.ones(n, bool)
        for i in range(n):
            if free[i]:  # the next centre takes all free vectors near it under the same parent
                mine = free & (apart[i] <= radius) & (paths[-1] == paths[-1][i])
                centre[mine], free[mine] = i, False
        paths.append(centre)
        radius /= 2
    paths.append(np.arange(n))
    order = np.lexsort(paths[::-1])
    apart, levels = apart[np.ix_(order, order)], []
    every = [np.flatnonzero(np.r_[True, np.diff(p[order]) != 0]) for p in paths]
    starts = every[-1:]
    for start in every[-2:0:-1]:  # a level that hardly groups the one below it rules nothing out
        if 2 * len(start) <= len(starts[0]):
            starts.insert(0, start)
    starts.insert(0, every[0])
    for start, below in zip(starts, [*starts[1:], None]):
        ends = np.r_[start[1:], n]
        reach = np.array([apart[s, s:e].max() for s, e in zip(start, ends)])
        first = start if below is None else np.searchsorted(below, start)
        last = ends if below is None else np.searchsorted(below, ends)
        levels.append(Level(start, reach, first, last))
    return order, levels


def close_pairs(a: np.ndarray, tree_a: list[Level], b: np.ndarray, tree_b: list[Level], cosine: float) -> np.ndarray:
    """Rows (i, j) of all vectors of two trees with at least this cosine."""
    limit = np.sqrt(2 - 2 * cosine) + MARGIN
    small_a, small_b = a.astype(np.float32), b.astype(np.float32)
    depth = max(len(tree_a), len(tree_b))
    tree_a, tree_b = (t + t[-1:] * (depth - len(t)) for t in (tree_a, tree_b))  # a vector is its own child
    near = np.ones((1, 1), bool)
    for above, below, over, under in zip(tree_a, tree_a[1:], tree_b, tree_b[1:]):
        facing = near.repeat(over.last - over.first, axis=1)
        near = np.zeros((len(below.centres), len(under.centres)), bool)
        for p in np.flatnonzero(facing.any(axis=1)):
            i, j = np.arange(above.first[p], above.last[p]), np.flatnonzero(facing[p])
            cosines = small_a[below.centres[i]] @ small_b[under.centres[j]].T
            # Rows against the widest centre of the other tree, then the few pairs left exactly.
            widest = np.minimum(2, limit + below.reach[i] + under.reach[j].max())
            x, y = np.nonzero(cosines >= (1 - widest**2 / 2 - ROUNDING).astype(np.float32)[:, None])
            bound = np.minimum(2, limit + below.reach[i[x]] + under.reach[j[y]])
            fits = cosines[x, y] >= 1 - bound**2 / 2 - ROUNDING
            near[i[x[fits]], j[y[fits]]] = True
    pairs = np.argwhere(near)
    parts = np.array_split(pairs, len(pairs) // 50_000 + 1)
    exact = np.concatenate([np.einsum("ij,ij->i", a[p[:, 0]], b[p[:, 1]]) for p in parts])
    return pairs[exact >= cosine]


def spanning(n: int, pairs: np.ndarray) -> np.ndarray:
    """For each of ``n`` nodes, the smallest node that the pairs connect it to."""
    label = np.arange(n)
    while True:
        low = np.minimum(label[pairs[:, 0]], label[pairs[:, 1]])
        new = label.copy()
        for side in (0, 1):
            np.minimum.at(new, label[pairs[:, side]], low)
            np.minimum.at(new, pairs[:, side], low)
        new = new[new]
        if (new == label).all():
            return label
        label = new


def _units(vectors: list) -> np.ndarray:
    x = np.array(vectors, np.float64)
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def linked_vectors(vectors: DataFrame, cosine: float = 0.95, block: int = 2_048) -> DataFrame:
    """Links every two rows of ``vectors`` (vec_id, embedding) whose cosine in
    double precision is at least ``cosine`` (over 0.5).

    One row per row: vec_id, n_links (other rows linked directly),
    component_id (the smallest vec_id reachable by links, itself included) and
    kept (vec_id = component_id).  A vector that is null, empty, zero or holds
    a null or non-finite number links with nothing, and so does a row without
    a vec_id, which has no component and is not kept.  Shorter vectors count
    as filled up with zeros.  Repeated rows link with each other; other columns
    are ignored; an empty table gives no rows."""
    v = F.col("embedding").cast("array<double>")
    finite = F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = F.coalesce(F.col("vec_id").isNotNull() & finite & F.exists(v, lambda x: x != 0), F.lit(False))
    width = vectors.agg(F.max(F.size("embedding"))).first()[0] or 0
    filled = F.concat(v, F.array_repeat(F.lit(0.0), F.greatest(F.lit(0), F.lit(width) - F.size(v))))
    rows = stored(vectors.select("vec_id", F.when(usable, filled).alias("v"))
                  .withColumn("key", F.xxhash64("v")), "vectors")
    # Equal vectors are one node, named by its smallest vec_id.
    nodes = stored(rows.filter("v is not null").groupBy("v").agg(
        F.min("vec_id").alias("node"), F.count("*").alias("copies")), "nodes")
    count = nodes.count()

    # Cells around a bounded number of pivots, and blocks of bounded size within them.
    wanted = min(TOP_CELLS, max(1, count // (2 * block)))
    pivots = _units([r["v"] for r in nodes.orderBy(F.xxhash64("node"), "node").limit(wanted).collect()]) if count else None

    def place(batch):
        near = _units(batch.column("v").to_pylist()) @ pivots.T
        return {"node": batch.column("node"), "copies": batch.column("copies"), "v": batch.column("v"),
                "cell": near.argmax(axis=1), "away": np.sqrt(np.maximum(0, 2 - 2 * near.max(axis=1)))}

    links = vectors.sparkSession.createDataFrame([], "node long, other long, n long")
    if count:
        placed = stored(map_batches(nodes, place, "node long, copies long, v array<double>, cell int, away double"), "cells")
        cells = {r["cell"]: (r["n"], r["r"]) for r in
                 placed.groupBy("cell").agg(F.count("*").alias("n"), F.max("away").alias("r")).collect()}
        links = stored(_block_links(placed, cells, pivots, cosine, block), "links")

    sums = links.groupBy("node").agg(F.sum("n").alias("n"))
    groups = components(links.select(F.col("node").alias("a"), F.col("other").alias("b")))
    known = (nodes.join(sums, "node", "left").join(groups, "node", "left")
             .select("v", (F.col("copies") - 1 + F.coalesce("n", F.lit(0))).alias("n_links"),
                     F.coalesce("component", "node").alias("component_id")))
    component = F.coalesce("component_id", "vec_id")
    return rows.join(known, "v", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"),
        F.coalesce(F.col("vec_id") == component, F.lit(False)).alias("kept"))


def _block_links(placed: DataFrame, cells: dict, pivots: np.ndarray, cosine: float, block: int) -> DataFrame:
    """node, other (a node that spans its links) and n (rows linked to it) for
    each pair of blocks whose cells may hold close vectors."""
    blocks, first = {}, 0
    for cell, (n, _) in sorted(cells.items()):
        blocks[cell] = range(first, first + -(-n // block))
        first = blocks[cell].stop
    limit = np.sqrt(2 - 2 * cosine) + MARGIN
    apart = _distances(pivots, pivots)
    partners = {c: [b for d in cells if apart[c, d] <= cells[c][1] + cells[d][1] + limit for b in blocks[d]] for c in cells}
    deal = F.create_map(*[F.lit(x) for c in cells for x in (c, blocks[c].start)])
    width = F.create_map(*[F.lit(x) for c in cells for x in (c, len(blocks[c]))])
    dealt = placed.withColumn("block", deal[F.col("cell")] + F.pmod(F.xxhash64("node"), width[F.col("cell")]).cast("int"))

    side = band_size(first)
    partners = {c: frozenset(p) for c, p in partners.items()}

    def plant(group: pd.DataFrame) -> pd.DataFrame:
        units = _units(group["v"].tolist())
        order, levels = cover_tree(units, least_radius=0.25)
        held = pickle.dumps((units[order], [vars(x) for x in levels], group["node"].to_numpy()[order], group["copies"].to_numpy()[order]))
        mine, cell = int(group["block"].iloc[0]), int(group["cell"].iloc[0])
        pairs = band_pairs(mine, partners[cell], side)
        return pd.DataFrame({"low": [p[0] for p in pairs], "high": [p[1] for p in pairs], "block": mine, "cell": cell, "tree": held})

    def compare(group: pd.DataFrame) -> pd.DataFrame:
        low, high = int(group["low"].iloc[0]), int(group["high"].iloc[0])
        trees = {b: pickle.loads(t) for b, t in zip(group["block"], group["tree"])}
        found = [_links_between(trees[a], trees[b], a == b, cosine) for a, cell in zip(group["block"], group["cell"]) if a // side == low
                 for b in trees if b // side == high and a <= b and b in partners[cell]]
        return pd.concat(found) if found else pd.DataFrame({"node": [], "other": [], "n": []}, dtype="int64")

    trees = dealt.groupBy("block").applyInPandas(plant, "low int, high int, block int, cell int, tree binary")
    return trees.groupBy("low", "high").applyInPandas(compare, "node long, other long, n long")


def band_size(blocks: int) -> int:
    """How many neighbouring blocks form a band."""
    return max(1, min(BAND_BLOCKS, -(-blocks // BANDS)))


def band_pairs(block: int, partners, side: int) -> list[tuple[int, int]]:
    """The pairs of bands in which a block meets its partners."""
    mine = block // side
    return sorted({(min(mine, b // side), max(mine, b // side)) for b in partners})


def _links_between(a: tuple, b: tuple, same: bool, cosine: float) -> pd.DataFrame:
    """node, other and n for the links between two blocks, or inside one."""
    pairs = close_pairs(a[0], [Level(**x) for x in a[1]], b[0], [Level(**x) for x in b[1]], cosine)
    if same:
        pairs = pairs[pairs[:, 0] != pairs[:, 1]]
        node, copies, both = a[2], a[3], pairs
    else:
        node, copies = np.concatenate([a[2], b[2]]), np.concatenate([a[3], b[3]])
        pairs = pairs + [0, len(a[2])]
        both = np.concatenate([pairs, pairs[:, ::-1]])
    n = np.bincount(both[:, 0], copies[both[:, 1]], len(node)).astype(np.int64)
    linked = n > 0
    return pd.DataFrame({"node": node, "other": node[spanning(len(node), pairs)], "n": n})[linked]

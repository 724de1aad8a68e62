"""A manifest that proves which rows a dataset holds.

Every row is a leaf digest.  The leaves of each group (a source) hang, in the
order of their keys, under a tree of digests, three to a node, and the groups'
tops hang under one tree in turn, whose top stands for the whole dataset.  A
row is proved by the digests beside its path: folding them with its own digest
must give the top.

Trees are stored as blocks of a fixed number of levels, so that no task holds a
whole group: the tops of the blocks are the leaves of the next layer of
blocks.  Inside a block the digests lie in van Emde Boas order: the upper half
of the levels first, then each subtree below it, each laid out likewise.  A
path from leaf to top so touches few stretches of memory, whatever the size of
a cache line, and the place of a node follows from arithmetic alone.

A path is text: for each level the digests to the left of the path's node, a
full stop and those to its right; levels are separated by slashes."""

from __future__ import annotations

import hashlib
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StringType, StructField, StructType

from tidemark.llm.frames import stored

RUN = 3     # nodes that share a parent
LEVELS = 8  # levels of a block below its top
BYTES = 32  # of a digest


def digest(text: str) -> str:
    return hashlib.sha256(text.encode("utf-8")).hexdigest()


def row_digest(*columns: Column) -> Column:
    """The digest of a row: each value as its length in bytes, a colon and its text; a null as a dash."""
    values = [c.cast("string") for c in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(v), F.lit(":"), v), F.lit("-")) for v in values]), 256)


def _size(levels: int) -> int:
    return (RUN**levels - 1) // (RUN - 1)


@lru_cache
def addresses(levels: int) -> tuple[np.ndarray, ...]:
    """For each level of a complete tree, from the top, where its nodes lie in van Emde Boas order."""
    if levels == 1:
        return (np.zeros(1, np.int64),)
    upper = levels // 2
    starts = _size(upper) + _size(levels - upper) * np.arange(RUN**upper)
    return addresses(upper) + tuple((starts[:, None] + a).ravel() for a in addresses(levels - upper))


def levels_above(leaves: int) -> int:
    """How many levels a tree needs above this many leaves."""
    levels = 0
    while leaves > 1:
        leaves, levels = -(-leaves // RUN), levels + 1
    return levels


def grow_block(leaves: list[bytes], above: int) -> bytes:
    """The digests of a tree with ``above`` levels over its leaves, in van Emde Boas order; absent nodes are zeros."""
    nodes, level = bytearray(BYTES * _size(above + 1)), leaves
    for depth in range(above, -1, -1):
        for at, node in zip(addresses(above + 1)[depth].tolist(), level):
            nodes[BYTES * at:BYTES * (at + 1)] = node
        level = [hashlib.sha256(b"".join(level[i:i + RUN]).hex().encode()).digest() for i in range(0, len(level), RUN)]
    return bytes(nodes)


def path_in_block(nodes: bytes, leaves: int, above: int, leaf: int) -> str:
    """The path from a leaf to the top of its block."""
    steps = []
    for depth in range(above, 0, -1):
        first, at = leaf - leaf % RUN, addresses(above + 1)[depth]
        beside = [nodes[BYTES * a:BYTES * (a + 1)].hex() for a in at[first:min(first + RUN, leaves)].tolist()]
        beside[leaf - first] = "."
        steps.append("".join(beside))
        leaf, leaves = leaf // RUN, -(-leaves // RUN)
    return "/".join(steps)


def fold(leaf: str, path: str) -> str:
    """The top that a leaf's digest and its path lead to."""
    for step in filter(None, path.split("/")):
        leaf = digest(step.replace(".", leaf))
    return leaf


def _numbered(rows: DataFrame, *order: str) -> DataFrame:
    """``rows`` with their place in their tree, from 0, and n, the rows of the
    tree.  Sorted ranges are numbered on their own, then moved on by the counts
    of the ranges before, so that a large tree is spread over many tasks."""
    ranges = stored(rows.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
                    .withColumn("at", F.monotonically_increasing_id()), "ordered-leaves")
    ranges = ranges.withColumn("part", F.shiftright("at", 33))
    runs = ranges.groupBy("tree", "part").agg(F.min("at").alias("first"), F.count("*").alias("rows"))
    tree = Window.partitionBy("tree")
    earlier = F.sum("rows").over(tree.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    runs = runs.select("tree", "part", "first", F.coalesce(earlier, F.lit(0)).alias("before"), F.sum("rows").over(tree).alias("n"))
    return (ranges.join(runs, ["tree", "part"]).withColumn("place", F.col("at") - F.col("first") + F.col("before"))
            .drop("at", "part", "first", "before"))


def _blocks(leaves: DataFrame, levels: int) -> DataFrame:
    """Gathers ``leaves`` (tree, place, n, node) into blocks: tree, block, n, leaves, above, nodes, top."""
    fan, names = RUN**levels, "tree string, block long, n long, leaves long, above int, nodes binary, top binary"
    schema = to_arrow_schema(StructType.fromDDL(names))

    def run(batches):
        open_block, held, done = None, [], []

        def close():
            if open_block:
                above = levels if open_block[2] > fan else levels_above(open_block[2])
                nodes = grow_block(held, above)
                done.append((*open_block, len(held), above, nodes, nodes[:BYTES]))

        for batch in batches:
            for tree, place, n, node in zip(*(batch.column(c).to_pylist() for c in ("tree", "place", "n", "node"))):
                if (tree, place // fan, n) != open_block:
                    close()
                    open_block, held = (tree, place // fan, n), []
                held.append(node)
                if len(done) == 64:
                    yield pa.RecordBatch.from_pylist([dict(zip(schema.names, d)) for d in done], schema)
                    done.clear()
        close()
        yield pa.RecordBatch.from_pylist([dict(zip(schema.names, d)) for d in done], schema)

    spread = leaves.select("tree", "place", "n", "node", F.floor(F.col("place") / fan).alias("block"))
    return stored(spread.repartition("tree", "block").sortWithinPartitions("tree", "place").mapInArrow(run, names), "blocks")


def _climbed(items: DataFrame, blocks: DataFrame, levels: int, results: dict) -> DataFrame:
    """``items`` (tree, place, further columns) with new text columns.  Each is
    made by a function in ``results`` from the item's row and its path to the
    top of the dataset.  Blocks travel to their items' tasks, each ahead of
    its items."""
    fan, kept = RUN**levels, items.columns
    both = items.withColumn("block", F.floor(F.col("place") / fan)).unionByName(
        blocks.select("tree", "block", "nodes", "leaves", "above", "onward"), allowMissingColumns=True)
    schema = StructType([*(StructField(f.name, f.dataType) for f in items.schema), *(StructField(n, StringType()) for n in results)])
    target = to_arrow_schema(schema)

    def run(batches):
        block = None
        for batch in batches:
            places, out = batch.column("place").to_pylist(), {n: [] for n in results}
            is_item = pa.array([p is not None for p in places])
            rows = batch.select(kept).to_pylist()
            for i, place in enumerate(places):
                if place is None:
                    block = [batch.column(c)[i].as_py() for c in ("nodes", "leaves", "above", "onward")]
                    continue
                inside = path_in_block(*block[:3], place % fan)
                path = "/".join(filter(None, (inside, block[3])))
                for name, make in results.items():
                    out[name].append(make(rows[i], path))
            found = batch.select(kept).filter(is_item)
            yield pa.RecordBatch.from_arrays([c.cast(f.type) for c, f in zip(found.columns, target)]
                                             + [pa.array(v, pa.string()) for v in out.values()], schema=target)

    return both.repartition("tree", "block").sortWithinPartitions("tree", "block", "place").mapInArrow(run, schema)


def _layers(leaves: DataFrame, levels: int) -> list[DataFrame]:
    """Layers of blocks over numbered leaves, up to one block for each tree."""
    layers, most = [], leaves.agg(F.max("n")).first()[0] or 0
    while True:
        layers.append(_blocks(leaves, levels))
        if most <= RUN**levels:
            return layers
        fan = RUN**levels
        leaves = layers[-1].filter(F.col("n") > fan).select(
            "tree", F.col("block").alias("place"), F.ceil(F.col("n") / fan).alias("n"), F.col("top").alias("node"))
        most = -(-most // fan)


def _tops(layers: list[DataFrame], levels: int) -> DataFrame:
    """The top of each tree: tree, top."""
    tops = [layer.filter(F.col("n") <= RUN**levels).select("tree", "top") for layer in layers]
    return stored(_union(tops), "tops")


def _union(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for frame in frames[1:]:
        out = out.unionByName(frame)
    return out


def _with_paths(layers: list[DataFrame], levels: int, onward: DataFrame) -> DataFrame:
    """The lowest layer's blocks with ``onward``, the path from each block's
    top to the top of the dataset, given that path for each tree (tree, onward)."""
    upper = None
    for layer in reversed(layers):
        proved = layer.filter(F.col("n") <= RUN**levels).join(onward, "tree")
        if upper is not None:
            part = layer.filter(F.col("n") > RUN**levels)
            above = _climbed(part.select("tree", F.col("block").alias("place")), upper, levels, {"onward": lambda _, path: path})
            proved = proved.unionByName(part.join(above.withColumnRenamed("place", "block"), ["tree", "block"]))
        upper = stored(proved, "proved-blocks")
    return upper


def _leaves(docs: DataFrame, group: str, key: str, fields: list[str]) -> DataFrame:
    """tree, key, node and nth, which tells rows with the same group and key
    apart, of each row.  Trees sort by the bytes of their group, null first."""
    tree = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit(""))
    found = docs.select(tree.alias("tree"), F.col(key).alias("key"), F.unhex(row_digest(*map(F.col, fields))).alias("node"))
    return found.withColumn("nth", F.row_number().over(Window.partitionBy("tree", "key").orderBy("node")))


def write_manifest(docs: DataFrame, path: str, group: str, key: str, fields: list[str], levels: int = LEVELS) -> str:
    """Writes the manifest of ``docs`` under ``path`` and returns its top digest.

    Rows are grouped by the column ``group`` and ordered by ``key`` and then by
    their digest, which covers ``fields``.  Nulls are a group, a first key and
    values of their own; repeated rows are leaves each; other columns are
    ignored; the top over no rows is the digest of an empty text."""
    spark = docs.sparkSession
    leaves = _numbered(stored(_leaves(docs, group, key, fields), "leaves"), "key", "node")
    leaves.write.parquet(f"{path}/leaves")
    leaves = spark.read.parquet(f"{path}/leaves")
    layers = _layers(leaves, levels)
    tops = _tops(layers, levels)

    groups = _numbered(tops.select(F.lit("").alias("tree"), F.col("tree").alias("name"), F.col("top").alias("node")), "name")
    over = _layers(groups, levels)
    top = _tops(over, levels).first()
    start = spark.createDataFrame([("", "")], "tree string, onward string")
    onward = _climbed(groups, _with_paths(over, levels, start), levels, {"onward": lambda _, path: path})
    onward.select(F.col("name").alias("tree"), "onward", F.lower(F.hex("node")).alias("group_top")).write.parquet(f"{path}/groups")
    onward = spark.read.parquet(f"{path}/groups").select("tree", "onward")
    _with_paths(layers, levels, onward).write.parquet(f"{path}/blocks")
    return bytes(top["top"]).hex() if top else digest("")


def check_rows(spark: SparkSession, path: str, top: str, docs: DataFrame, group: str, key: str, fields: list[str],
               levels: int = LEVELS) -> DataFrame:
    """Checks ``docs``, a copy of a dataset, against its manifest under
    ``path``, whose top digest ``top`` is known from a trusted place.

    One row per row of the manifest: the key (named as in ``docs``), leaf,
    group_top, proof_sha256 (of the digests beside its path, from the leaf up),
    folded_top, to which the copy's row and that path lead, and verified,
    whether that is ``top``.  Rows are found by group and key, those that share
    both by the order of their digests.  A row that the copy lacks has no
    folded_top and is not verified; rows that the manifest lacks are left
    out."""
    blocks = spark.read.parquet(f"{path}/blocks")
    copy = _leaves(docs, group, key, fields).withColumnRenamed("node", "claimed").withColumnRenamed("key", "copy_key")
    leaves = spark.read.parquet(f"{path}/leaves")
    same = ((leaves.tree == copy.tree) & leaves.key.eqNullSafe(copy.copy_key) & (leaves.nth == copy.nth))
    items = leaves.join(copy, same, "left").select(leaves.tree, "key", "place", leaves.node, "claimed")
    found = _climbed(items, blocks, levels, {
        "proof_sha256": lambda _, path: digest(path.replace(".", "").replace("/", "")),
        "folded_top": lambda row, path: row["claimed"] and fold(row["claimed"].hex(), path)})
    groups = spark.read.parquet(f"{path}/groups").select("tree", "group_top")
    return found.join(groups, "tree").select(
        F.col("key").alias(key), F.lower(F.hex("node")).alias("leaf"), "group_top", "proof_sha256", "folded_top",
        F.coalesce(F.col("folded_top") == top, F.lit(False)).alias("verified"))

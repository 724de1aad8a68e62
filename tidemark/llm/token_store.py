"""A token store: raw token ids in shards, with keyed access.

Each shard holds the documents of one range of doc_id in ascending order as
two files.  ``.ids`` is nothing but their ids, as little-endian unsigned 16-
or 32-bit integers, ready to be memory-mapped by a training job.  ``.npz``
maps a doc_id to its place there with a minimal perfect hash; a stored
fingerprint of each key rejects doc_ids that the shard lacks.  The Parquet
table ``shards`` lists the files of completed tasks, so files left by a failed
attempt are never read."""

from __future__ import annotations

import io
import uuid
import zlib

import numpy as np
import pandas as pd
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm import perfect_hash
from tidemark.llm.encoders import encoder, read_definition
from tidemark.llm.frames import key_ranges, map_batches, texts

NULL_KEY = -(2**63)  # stands for a null doc_id, which sorts first
SHARDS = "shard int, file string, width int, docs long, tokens long"
FINGERPRINT_SEED = 1_000


def _hashed(keys: np.ndarray) -> np.ndarray:
    return np.asarray(keys, np.int64).view(np.uint64)


def shard_index(keys: np.ndarray, lengths: np.ndarray) -> dict[str, np.ndarray]:
    """The index of one shard from its rows' ascending keys and token counts."""
    distinct, first, rows = np.unique(keys, return_index=True, return_counts=True)
    table = perfect_hash.build(_hashed(distinct))
    slot = perfect_hash.find(table, _hashed(distinct))
    out = {n: np.zeros(len(distinct), t) for n, t in (("print", "<u4"), ("row", "<i8"), ("rows", "<i8"))}
    out["print"][slot] = perfect_hash.mix(_hashed(distinct), FINGERPRINT_SEED).astype("<u4")
    out["row"][slot], out["rows"][slot] = first, rows
    return table | out | {"offsets": np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])}


def look_up(index: dict[str, np.ndarray], keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First row and number of rows of each key; 0 rows for keys not stored."""
    slot = perfect_hash.find(index, _hashed(keys))
    known = slot >= 0
    known[known] = (index["print"][slot[known]]
                    == perfect_hash.mix(_hashed(keys[known]), FINGERPRINT_SEED).astype("<u4"))
    slot = np.where(known, slot, 0)
    if not len(index["row"]):
        return slot, slot
    return index["row"][slot], np.where(known, index["rows"][slot], 0)


def write_tokens(docs: DataFrame, tokenizer: str, path: str, end_id: int, shard_bytes: int = 32 << 20) -> None:
    """Encodes every text of ``docs`` (doc_id, text) with the file
    ``tokenizer``, closes each with ``end_id`` and writes them to the new
    folder ``path`` (any store that pyarrow opens by its address), about
    ``shard_bytes`` of text to a shard.

    A null or empty text is stored as the end id alone.  Rows that share a
    doc_id are all stored, in the order of their ids; a null doc_id comes
    first; other columns are ignored; an empty table gives an empty store."""
    definition = docs.sparkSession.sparkContext.broadcast(read_definition(tokenizer))
    cuts, shards = key_ranges(docs, "doc_id", F.octet_length("text") + F.lit(1), shard_bytes)
    cuts = np.array(cuts, np.int64)
    end = end_id.to_bytes(4, "little")
    largest = max(encoder(definition.value).library.get_vocab_size(with_added_tokens=True) - 1, end_id)
    width = 2 if largest < 2**16 else 4

    def encode(batch):
        write = encoder(definition.value).encode
        keys = np.array([NULL_KEY if k is None else k for k in batch.column("doc_id").to_pylist()], np.int64)
        ids = [np.frombuffer(write(t) + end, "<u4").astype(f"<u{width}").tobytes() for t in texts(batch)]
        return {"key": keys, "shard": np.searchsorted(cuts, keys, side="right"), "ids": ids}

    def write(batches):
        keys, lengths, out, name, shard = [], [], None, f"{path}/{uuid.uuid4().hex}", 0
        for batch in batches:
            if out is None:
                store, at = fs.FileSystem.from_uri(name)
                store.create_dir(at.rpartition("/")[0])
                out, shard = store.open_output_stream(f"{at}.ids"), batch.column("shard")[0].as_py()
            keys.append(batch.column("key").to_numpy())
            for ids in batch.column("ids"):
                out.write(ids.as_buffer())
                lengths.append(len(ids.as_buffer()) // width)
        if out is None:
            return
        out.close()
        index = io.BytesIO()
        np.savez(index, **shard_index(np.concatenate(keys), np.array(lengths)))
        with store.open_output_stream(f"{at}.npz") as file:
            file.write(index.getvalue())
        row = {"shard": [shard], "file": [name], "width": [width], "docs": [len(lengths)], "tokens": [sum(lengths)]}
        yield pa.RecordBatch.from_pydict(row, schema=pa.schema(
            [("shard", pa.int32()), ("file", pa.string()), ("width", pa.int32()), ("docs", pa.int64()),
             ("tokens", pa.int64())]))

    encoded = map_batches(docs.select("doc_id", "text"), encode, "key long, shard int, ids binary")
    (encoded.repartitionById(shards, "shard").sortWithinPartitions("key", "ids").mapInArrow(write, SHARDS)
     .write.parquet(f"{path}/shards"))
    docs.sparkSession.createDataFrame([(int(c),) for c in cuts], "cut long").coalesce(1).write.parquet(f"{path}/cuts")


def read_tokens(spark: SparkSession, path: str, keys: DataFrame) -> DataFrame:
    """Looks up each distinct doc_id of ``keys`` in the store at ``path`` and
    reads its ids.  One row per stored document: doc_id, start (ids of all
    documents before it), n_tokens and ids_crc32 (its ids as little-endian
    unsigned 32-bit integers).  A doc_id that is not stored gives no row; a
    null doc_id finds the documents stored without one."""
    cuts = np.array(sorted(r["cut"] for r in spark.read.parquet(f"{path}/cuts").collect()), np.int64)
    # One row per shard: what the driver holds here is the list of files.
    shards, before = {}, 0
    for r in spark.read.schema(SHARDS).parquet(f"{path}/shards").orderBy("shard").collect():
        shards[r["shard"]] = (r["file"], r["width"], before)
        before += r["tokens"]
    shards = spark.sparkContext.broadcast(shards)

    def place(batch):
        key = np.array([NULL_KEY if k is None else k for k in batch.column("doc_id").to_pylist()], np.int64)
        return {"key": key, "shard": np.searchsorted(cuts, key, side="right")}

    def read(group: pd.DataFrame) -> pd.DataFrame:
        columns = ["doc_id", "start", "n_tokens", "ids_crc32"]
        entry = shards.value.get(int(group["shard"].iloc[0]))
        if entry is None:
            return pd.DataFrame(columns=columns)
        file, width, start = entry
        store, at = fs.FileSystem.from_uri(file)
        with store.open_input_file(f"{at}.npz") as f:
            index = dict(np.load(io.BytesIO(f.read())))
        keys = np.sort(group["key"].to_numpy())
        rows = []
        with store.open_input_file(f"{at}.ids") as f:
            for key, row, n in zip(keys, *look_up(index, keys)):
                for i in range(row, row + n):
                    lo, hi = index["offsets"][i], index["offsets"][i + 1]
                    ids = np.frombuffer(f.read_at(int(hi - lo) * width, int(lo) * width), f"<u{width}")
                    rows.append((None if key == NULL_KEY else int(key), int(start + lo), int(hi - lo),
                                 zlib.crc32(ids.astype("<u4").tobytes())))
        return pd.DataFrame(rows, columns=columns).astype({"doc_id": "Int64"})

    return (map_batches(keys.select("doc_id").distinct(), place, "key long, shard int").groupBy("shard")
            .applyInPandas(read, "doc_id long, start long, n_tokens long, ids_crc32 long"))

"""How the tokens of two tokenizers line up.

Both tokenizers spell the same bytes, so their tokens overlap where their byte
ranges do.  Merging the two lists of token ends gives every overlap: between
one end and the next lie exactly one token of each.  The merge is cut into
pieces of equal work, however long a document is: the cut after a given number
of ends is found by binary search along a diagonal of the merge, so no piece
waits for another.  Pieces are rows of their own, spread over all tasks; each
finds its overlaps alone, and groups of tokens that run over a cut are joined
from the pieces' texts."""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.core.broadcast import Broadcast
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tidemark.llm.encoders import BYTE_LETTERS, PieceEncoder, TokenEncoder, read_definition
from tidemark.llm.frames import map_batches, stored, texts

PIECE_ENDS = 32_768         # token ends in a full piece
BATCH_TOKENS = 400_000      # about as many tokens are held or merged at a time
REMEMBERED_WORDS = 300_000  # whose ids a worker keeps, for each tokenizer
KNOWN_PAIRS = 1 << 19       # most id pairs whose counts every task holds; the others are joined


class Spelling:
    """The bytes of each token id: their lengths, and all of them in one array."""

    def __init__(self, tokens: list[bytes]):
        self.lengths = np.array([len(t) for t in tokens], np.int64)
        self._starts = np.cumsum(self.lengths) - self.lengths
        self._bytes = np.frombuffer(b"".join(tokens), np.uint8)

    def spells(self, ids: np.ndarray, raw: bytes) -> bool:
        """Whether the tokens ``ids`` joined are exactly ``raw``."""
        lengths = self.lengths[ids]
        if lengths.sum() != len(raw):
            return False
        shift = np.repeat(self._starts[ids] - (np.cumsum(lengths) - lengths), lengths)
        return bool((self._bytes[shift + np.arange(len(raw))] == np.frombuffer(raw, np.uint8)).all())


class TwoTokenizers:
    """A byte-level tokenizer (A) and a sentence-piece model (B) over the same
    text, after one space; special strings in a text are plain text."""

    def __init__(self, a_definition: str, b_model: bytes):
        self._a, self._b = TokenEncoder(a_definition, REMEMBERED_WORDS), PieceEncoder(b_model, REMEMBERED_WORDS)
        self._a.library.encode_special_tokens = True
        letters = {ord(c): b for b, c in BYTE_LETTERS.items()}
        a_tokens = [(self._a.library.id_to_token(i) or "").translate(letters) for i in range(self._a.library.get_vocab_size())]
        # Only special tokens have other letters; no text is encoded as one.
        self.a = Spelling([t.encode("latin-1", "replace") for t in a_tokens])
        library = self._b.library
        self.b = Spelling([bytes([int(p[3:5], 16)]) if library.is_byte(i) else p.replace("▁", " ").encode("utf-8")
                           for i, p in enumerate(library.id_to_piece(list(range(library.get_piece_size()))))])
        most = max(len(self.a.lengths), len(self.b.lengths))
        # Each id's decimal digits as the bytes of one number, the last of them free for a mark.
        self.digits = np.array([str(i).encode() for i in range(most)], "S8").view("<u8")
        self.id_type = np.uint16 if most <= 1 << 16 else np.uint32

    def encode(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Ids by A and by B; none where the text is empty or either doesn't spell it."""
        if text:
            raw = b" " + text.encode("utf-8")
            a, b = (np.frombuffer(ids, np.uint32).astype(self.id_type) for ids in (self._a.encode(" " + text), self._b.encode(text)))
            if self.a.spells(a, raw) and self.b.spells(b, raw):
                return a, b
        return np.zeros(0, self.id_type), np.zeros(0, self.id_type)


@lru_cache(maxsize=1)
def two_tokenizers(a_definition: str, b_model: bytes) -> TwoTokenizers:
    return TwoTokenizers(a_definition, b_model)


def cuts(a_ends: np.ndarray, b_ends: np.ndarray, size: int) -> np.ndarray:
    """Where to cut the merge of two ascending lists after every ``size`` ends:
    rows of (ends of A before the cut, ends of B before it), from (0, 0) to the
    whole lists.  Of equal ends, A's comes first."""
    steps = np.append(np.arange(0, len(a_ends) + len(b_ends), size), len(a_ends) + len(b_ends))
    low, high = np.maximum(0, steps - len(b_ends)), np.minimum(steps, len(a_ends))
    while (low < high).any():
        # On the diagonal i + j = step: the end of A at i belongs before the cut if B's at j - 1 doesn't come first.
        i = (low + high) // 2
        open_ = low < high
        i_safe, j_safe = np.minimum(i, len(a_ends) - 1), np.clip(steps - i - 1, 0, len(b_ends) - 1)
        before = a_ends[i_safe] <= b_ends[j_safe]
        low, high = np.where(open_ & before, i + 1, low), np.where(open_ & ~before, i, high)
    return np.column_stack([low, steps - low])


class Pieces:
    """The pieces in an Arrow batch, side by side in one range of positions, so
    that all are merged at once but none meets its neighbour."""

    def __init__(self, batch: pa.RecordBatch, both: TwoTokenizers):
        column = lambda name: batch.column(name).to_numpy(zero_copy_only=False)
        self.n = np.arange(batch.num_rows)
        sides, spans = [], np.zeros(batch.num_rows, np.int64)
        for side, lengths in (("a", both.a.lengths), ("b", both.b.lengths)):
            held = batch.column(side).to_pylist()
            ids = np.frombuffer(b"".join(held), both.id_type)
            counts = np.array([len(h) for h in held], np.int64) // ids.itemsize
            owner, sums = np.repeat(self.n, counts), np.concatenate([[0], np.cumsum(lengths[ids])])
            firsts = np.cumsum(counts) - counts
            before = column(f"{side}_start") - sums[firsts]
            inside = np.arange(len(ids)) - firsts[owner] < column(f"n_{side}")[owner]
            sides.append((ids.astype(np.int64), owner, sums[1:] + before[owner], inside))
            spans = np.maximum(spans, sums[firsts + counts] + before + 1)
        shift = np.cumsum(spans) - spans
        (self.a_ids, self.a_owner, a_ends, self.a_inside), (self.b_ids, self.b_owner, b_ends, self.b_inside) = sides
        self.a_ends, self.b_ends = a_ends + shift[self.a_owner], b_ends + shift[self.b_owner]
        # A token of B closes a group where a token of A ends with it, in this piece or just before it.
        self._a_next = np.searchsorted(self.a_ends, self.b_ends, "right")
        earlier = (column("a_start") + shift)[self.b_owner]
        before = np.concatenate([[-1], self.a_ends])[self._a_next]
        self.closes = self.b_inside & ((before == self.b_ends) | (earlier == self.b_ends))

    def links(self) -> tuple[np.ndarray, np.ndarray]:
        """The owner and the id pair (A's id in the upper half) of every
        overlap that ends in its piece."""
        b_next = np.searchsorted(self.b_ends, self.a_ends[self.a_inside], "left")
        alone = self.b_inside & ~self.closes  # where both end, A's end has given the overlap
        pairs = np.concatenate([self.a_ids[self.a_inside] << 32 | self.b_ids[b_next],
                                self.a_ids[self._a_next[alone]] << 32 | self.b_ids[alone]])
        return np.concatenate([self.a_owner[self.a_inside], self.b_owner[alone]]), pairs

    def group_texts(self, digits: np.ndarray) -> list[bytes]:
        """Each piece's ids in order, as `a1,a2|b1;a3|b2,b3;`; a group without
        ids of A in the piece lacks the bar."""
        closed = self.b_ends[self.closes]
        a, b = self.a_inside, self.b_inside
        sides = [(self.a_ids[a], self.a_owner[a], self.a_ends[a], b"|,"), (self.b_ids[b], self.b_owner[b], self.b_ends[b], b";,")]
        # A group is known by its piece and the closed groups before it.
        groups = [np.searchsorted(closed, ends, "left") + owner for _, owner, ends, _ in sides]
        places = [np.arange(len(groups[0])) + np.searchsorted(groups[1], groups[0], "left"),
                  np.arange(len(groups[1])) + np.searchsorted(groups[0], groups[1], "right")]
        text = np.zeros(sum(map(len, groups)), "<u8")
        for (ids, _, _, marks), group, place in zip(sides, groups, places):
            last = np.append(group[1:] != group[:-1], True)[:len(group)]
            text[place] = digits[ids] | np.where(last, *(np.uint64(m << 56) for m in marks))
        ends = np.cumsum(sum(np.bincount(owner, minlength=len(self.n)) for _, owner, _, _ in sides))
        return [text[s:e].tobytes().translate(None, b"\0") for s, e in zip(np.append(0, ends[:-1]), ends)]


def joined_groups(parts: list[tuple[bytes, bool]]) -> bytes:
    """The groups of a document from its pieces' texts, each with whether its
    last group runs on into the next piece."""
    done, a, b = [], [], []
    for text, runs_on in parts:
        groups = text[:-1].split(b";") if text else []
        if text.endswith(b"|"):
            groups[-1] += b"|"
        for i, group in enumerate(groups):
            ids, bar, rest = group.rpartition(b"|")
            a += [ids] if ids else []
            b += [rest] if rest else []
            if i < len(groups) - 1 or not runs_on:
                done.append(b",".join(a) + b"|" + b",".join(b))
                a, b = [], []
    return b";".join(done)


PIECES = "row long, doc_id long, piece int, pieces int, a_start long, b_start long, n_a long, n_b long, a binary, b binary"


def read_tokenizers(spark: SparkSession, a_file: str, b_file: str) -> Broadcast:
    """Both tokenizer files, for every task."""
    return spark.sparkContext.broadcast((read_definition(a_file), Path(b_file).read_bytes()))


def token_pieces(docs: DataFrame, files: Broadcast, size: int = PIECE_ENDS) -> DataFrame:
    """The tokens of each row of ``docs`` (doc_id, text) by both tokenizers, in
    pieces of ``size`` token ends.  ``row`` numbers the rows of ``docs``; n_a
    and n_b tokens end in the piece; a and b hold their ids, and one more, if
    there is one, that reaches beyond it."""
    schema = to_arrow_schema(StructType.fromDDL(PIECES))

    def cut(both: TwoTokenizers, text: str) -> Iterator[tuple]:
        a, b = both.encode(text)
        a_ends, b_ends = np.cumsum(both.a.lengths[a]), np.cumsum(both.b.lengths[b])
        edges = cuts(a_ends, b_ends, size).tolist() if len(a) else [[0, 0], [0, 0]]
        for piece, ((i, j), (i_next, j_next)) in enumerate(zip(edges[:-1], edges[1:])):
            yield (piece, len(edges) - 1, a_ends[i - 1] if i else 0, b_ends[j - 1] if j else 0, i_next - i, j_next - j,
                   a[i:i_next + 1].tobytes(), b[j:j_next + 1].tobytes())

    def arrow(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)

    def run(batches):
        both, row, held, tokens = two_tokenizers(*files.value), TaskContext.get().partitionId() << 33, [], 0
        for batch in batches:
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), texts(batch)):
                for piece in cut(both, text):
                    held.append((row, doc_id, *piece))
                    tokens += piece[4] + piece[5]
                row += 1
                if tokens > BATCH_TOKENS:
                    yield arrow(held)
                    held, tokens = [], 0
        if held:
            yield arrow(held)

    return stored(docs.select("doc_id", "text").mapInArrow(run, PIECES), "token-pieces")


def _map_pieces(pieces: DataFrame, files: Broadcast, rows: Callable[[pa.RecordBatch, Pieces, TwoTokenizers], dict],
                schema: str) -> DataFrame:
    """Maps pieces to columns, a bounded number of tokens at a time."""
    target = to_arrow_schema(StructType.fromDDL(schema))

    def run(batches):
        both = two_tokenizers(*files.value)
        for batch in batches:
            tokens = np.cumsum(batch.column("n_a").to_numpy() + batch.column("n_b").to_numpy()) // BATCH_TOKENS
            edges = [0, *(np.flatnonzero(np.diff(tokens)) + 1).tolist(), batch.num_rows]
            for start, end in zip(edges[:-1], edges[1:]):
                part = batch.slice(start, end - start)
                columns = rows(part, Pieces(part, both), both)
                yield pa.RecordBatch.from_arrays([pa.array(columns[f.name], f.type) for f in target], schema=target)

    return pieces.mapInArrow(run, schema)


def pair_counts(pieces: DataFrame, files: Broadcast) -> DataFrame:
    """How often each id pair overlaps: pair (A's id in the upper 32 bits), n,
    and best, whether no other id of A overlaps that id of B more often."""
    def rows(_, found, __):
        pairs, n = np.unique(found.links()[1], return_counts=True)
        return {"pair": pairs, "n": n}

    counts = _map_pieces(pieces, files, rows, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n"))
    same_b = Window.partitionBy(F.col("pair").bitwiseAND(F.lit(0xFFFFFFFF)))  # at most one row per id of A
    return stored(counts.withColumn("best", F.col("n") == F.max("n").over(same_b)), "pair-counts")


def _frequent(counts: DataFrame, most: int) -> int:
    """The lowest power of two such that at most ``most`` pairs overlap that often."""
    levels = counts.groupBy(F.floor(F.log2("n")).cast("int").alias("level")).agg(F.count("*").alias("pairs"))
    total, least = 0, 62
    for level, pairs in sorted(levels.collect(), reverse=True):
        total += pairs
        if total > most:
            break
        least = level
    return 1 << least


def align(docs: DataFrame, a_file: str, b_file: str, size: int = PIECE_ENDS, known: int = KNOWN_PAIRS) -> DataFrame:
    """Aligns the tokens of the byte-level tokenizer ``a_file`` (A) with those
    of the sentence-piece model ``b_file`` (B) in each row of ``docs`` (doc_id,
    text); A reads the text after one space, as B does by itself.

    One row per row of ``docs``: doc_id; n_a and n_b, its tokens; n_groups,
    the groups between bytes where tokens of both end; n_links, pairs of
    tokens that overlap; n_best, links whose id pair is the most frequent for
    B's id over all rows; count_sum, the summed frequencies of the links' id
    pairs; and groups_sha256, of the groups' ids as `a1,a2|b1;a3|b2,b3`.

    A text that is null, empty or not spelled exactly by both has no tokens:
    zeros and an empty digest.  Repeated rows count each; a null doc_id stays
    null; other columns are ignored; an empty table gives no rows.  The
    frequencies of at most ``known`` frequent pairs go to every task; links of
    the other pairs are joined with theirs."""
    spark = docs.sparkSession
    files = read_tokenizers(spark, a_file, b_file)
    pieces = token_pieces(docs, files, size)
    counts = pair_counts(pieces, files)
    least = _frequent(counts, known)
    table = counts.filter(F.col("n") >= least).toArrow().sort_by("pair")
    frequent = spark.sparkContext.broadcast(tuple(table[c].to_numpy() for c in ("pair", "n", "best")))

    def rows(batch, found, both):
        owner, pairs = found.links()
        known_pairs, n, best = frequent.value
        at = np.minimum(np.searchsorted(known_pairs, pairs), max(0, len(known_pairs) - 1))
        hit = known_pairs[at] == pairs if len(known_pairs) else np.zeros(len(pairs), bool)
        count_sum, n_best = np.zeros((2, batch.num_rows), np.int64)
        np.add.at(count_sum, owner[hit], n[at[hit]])
        np.add.at(n_best, owner[hit], best[at[hit]])
        order = np.argsort(owner[~hit], kind="stable")
        rare = np.split(pairs[~hit][order], np.searchsorted(owner[~hit][order], found.n[1:]))
        ids, n_groups = found.group_texts(both.digits), np.bincount(found.b_owner[found.closes], minlength=batch.num_rows)
        whole = (batch.column("pieces").to_numpy() == 1).tolist()
        return {**{c: batch.column(c) for c in ("row", "doc_id", "piece", "n_a", "n_b")}, "n_groups": n_groups,
                "n_links": np.bincount(owner, minlength=batch.num_rows), "n_best": n_best, "count_sum": count_sum, "rare": rare,
                "groups_sha256": [_digest(t[:-1]) if w else None for t, w in zip(ids, whole)],
                "ids": [None if w else t for t, w in zip(ids, whole)],
                "runs_on": [t.count(b";") + t.endswith(b"|") > g for t, g in zip(ids, n_groups)]}

    sums = ["n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum"]
    found = stored(_map_pieces(pieces, files, rows, "row long, doc_id long, piece int, " + "".join(f"{c} long, " for c in sums)
                               + "rare array<long>, groups_sha256 string, ids binary, runs_on boolean"), "aligned-pieces")
    whole = found.filter("groups_sha256 is not null").select("row", "doc_id", *sums, "groups_sha256")
    # The pieces of one document: as many as its length needs.
    parts = found.filter("groups_sha256 is null").groupBy("row").agg(
        F.first("doc_id").alias("doc_id"), *[F.sum(c).alias(c) for c in sums],
        F.sort_array(F.collect_list(F.struct("piece", "ids", "runs_on"))).alias("parts"))

    def stitch(batch):
        parts = [[(p["ids"], p["runs_on"]) for p in row] for row in batch.column("parts").to_pylist()]
        return {**{c: batch.column(c) for c in ("row", "doc_id", *sums)}, "groups_sha256": [_digest(joined_groups(p)) for p in parts]}

    documents = whole.unionByName(map_batches(parts, stitch, "row long, doc_id long, " + "".join(f"{c} long, " for c in sums)
                                              + "groups_sha256 string"))
    rare = (found.select("row", F.explode("rare").alias("pair")).join(counts.filter(F.col("n") < least), "pair")
            .groupBy("row").agg(F.sum("n").alias("rare_sum"), F.count_if("best").alias("rare_best")))
    return documents.join(rare, "row", "left").select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", (F.col("n_best") + F.coalesce("rare_best", F.lit(0))).alias("n_best"),
        (F.col("count_sum") + F.coalesce("rare_sum", F.lit(0))).alias("count_sum"), "groups_sha256")


def _digest(ids: bytes) -> str:
    return hashlib.sha256(ids).hexdigest() if ids else ""

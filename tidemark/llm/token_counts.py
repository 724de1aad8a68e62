"""Token counts of whole documents."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tidemark.llm.encoders import counter, read_definition
from tidemark.llm.frames import map_batches, texts


def count_tokens(docs: DataFrame, tokenizer: str, limit: int = 1024) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text): its UTF-8 bytes, its tokens
    as the library counts them for the file ``tokenizer`` (no special tokens
    added, no truncation), and whether they exceed ``limit``.

    Strings of the vocabulary that encode alone as one token are found once
    per worker; pre-tokens equal to one count as one, only others are merged.
    There is no shuffle and nothing depends on the other rows: repeated rows
    give repeated results, a null or empty text has 0 tokens, a null doc_id
    stays null, other columns are ignored, and an empty table gives no rows."""
    definition = docs.sparkSession.sparkContext.broadcast(read_definition(tokenizer))

    def rows(batch):
        counts = counter(definition.value)
        found = texts(batch)
        n = [counts.count(t) for t in found]
        return {"doc_id": batch.column("doc_id"), "n_bytes": [len(t.encode()) for t in found], "n_tokens": n,
                "over_limit": [x > limit for x in n]}

    return map_batches(docs.select("doc_id", "text"), rows,
                       "doc_id long, n_bytes long, n_tokens long, over_limit boolean")

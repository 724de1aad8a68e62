"""The corpus jobs over a data folder: each reads its whole tables and
returns one result table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm import (mixing, packing, passages, quality, rule_outliers, simhash, sketches, token_alignment, token_counts,
                          token_store, toxicity, vectors)
from tidemark.llm.encoders import tokenizer_file
from tidemark.session import work_dir
from tidemark.sources.tables import read_table


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes and byte-level tokens of each document, and whether it exceeds a 1,024-token context."""
    return token_counts.count_tokens(read_table(spark, data_dir, "documents"), tokenizer_file("byte_bpe_50k.json"))


def stored_token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes all documents' token ids as raw shards, then reads every document back by its key."""
    docs = read_table(spark, data_dir, "documents")
    path = work_dir(spark, "token-store")
    token_store.write_tokens(docs, tokenizer_file("word_bpe_49k.json"), path, end_id=1)
    return token_store.read_tokens(spark, path, docs)


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's place in training sequences of 2,048 tokens."""
    return packing.pack_documents(read_table(spark, data_dir, "documents"), tokenizer_file("byte_bpe_50k.json"), end_id=1)


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's SimHash fingerprint and its group of near copies."""
    return simhash.near_duplicates(read_table(spark, data_dir, "documents"), distance=2, shingle=3)


def repeated_passage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document repeat 50-word passages of earlier documents, and a digest of the rest."""
    found = passages.repeated_passages(read_table(spark, data_dir, "documents"), window=50)
    kept = F.coalesce(F.sha2("kept_text", 256), "words_sha256")
    return found.select("doc_id", "n_words", "n_removed", kept.alias("kept_sha256"))


def held_out(doc_id: str = "doc_id") -> Column:
    """A fixed quarter of all documents, kept from learning."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 4 == 2, F.lit(False))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """A toxicity score of each document, learnt without a quarter of them."""
    docs, labels = (read_table(spark, data_dir, t) for t in ("documents", "labels"))
    model = toxicity.learn(docs.filter(~held_out()), labels.filter(~held_out()))
    return toxicity.score(docs, model).select("doc_id", held_out().alias("held_out"), "score", "predicted")


def document_sketches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of each document and of a copy with its last quarter changed, and their likeness."""
    return sketches.edited_copies(read_table(spark, data_dir, "documents"))


def quality_judgements(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quality of each document from its text and its source; a source
    stands for a host, and each of its languages for a path."""
    docs, labels = (read_table(spark, data_dir, t) for t in ("documents", "labels"))
    return quality.judge(docs, quality.learn(docs, labels), host="source", path="lang")


def language_mix_rates(docs: DataFrame) -> DataFrame:
    """How often to see each document so that small languages gain weight and no document is lost."""
    targets = mixing.smoothed_targets(docs, "lang")
    return mixing.document_rates(docs, mixing.learn_domains(docs, "lang", list(targets)), targets, least=1.0)


def mixing_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's language chances and its rate in the training mix."""
    return language_mix_rates(read_table(spark, data_dir, "documents"))


def linked_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each embedding's close neighbours, counted, and the group they form."""
    return vectors.linked_vectors(read_table(spark, data_dir, "embeddings"), cosine=0.95)


def aligned_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the byte-level and the sentence-piece tokens of each document line up."""
    return token_alignment.align(read_table(spark, data_dir, "documents"),
                                 tokenizer_file("byte_bpe_50k.json"), tokenizer_file("piece_bpe_32k.model"))


def rule_judgements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rule statistics of each document, and whether it is fit to keep."""
    docs, labels = (read_table(spark, data_dir, t) for t in ("documents", "labels"))
    return rule_outliers.judge(docs, labels)

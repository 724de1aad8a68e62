"""A training corpus from raw documents: toxic texts go, one document of each
group of near copies stays, repeated passages are cut, small languages gain
weight, and the rest is packed into training sequences.

Each stage takes (spark, docs, data_dir) and returns a DataFrame; ``run``
writes each result in the shared checkpoint folder and reads it for the next."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemark.llm import mixing, packing, passages, queries, simhash, toxicity
from tidemark.llm.encoders import tokenizer_file
from tidemark.llm.frames import stored
from tidemark.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return toxicity.without_toxic(docs, toxicity.learn(docs, read_table(spark, data_dir, "labels")))


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return simhash.one_of_each(docs, distance=2, shingle=3)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return passages.remove_repeats(docs, window=50)


def mix_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return mixing.mixed(docs, queries.language_mix_rates(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return packing.pack_documents(docs, tokenizer_file("byte_bpe_50k.json"), end_id=1)


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_copies),
    ("repeated passages", cut_repeated_passages),
    ("language mix", mix_languages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Applies all stages to the documents of a data folder."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, data_dir)

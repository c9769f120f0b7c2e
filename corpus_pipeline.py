"""Prepares a text corpus for training, stage by stage.

Toxic documents go, one of each group of near-duplicates stays, personal data
is replaced, sources are mixed to their target weights, and what remains is
packed into sequences. Each stage reads what the one before has written, so a
run that stops can go on from the last finished table.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from riskframe.llm import mixing, packing, pii, simhash, toxicity
from riskframe.llm.tokens import read_vocabulary, tokenizer_path
from riskframe.session import checkpoint_dir
from riskframe.sources import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Without documents scored as toxic."""
    return toxicity.drop_toxic(docs, read_table(spark, data_dir, "labels"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return simhash.keep_one_per_group(docs)


def redact_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, with personal data replaced by its kind."""
    return pii.redact_documents(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents as often as the mix of sources takes them."""
    return mixing.take_mix(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents' token pieces with their ids and places in training sequences."""
    return packing.pack_texts(docs, read_vocabulary(tokenizer_path()), keep_ids=True)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("personal_data", redact_personal_data),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of a table folder; the result of the last is returned.

    The tables between the stages lie in a new folder beside the checkpoints
    and stay there, as the result may still read them.
    """
    folder = f"{checkpoint_dir(spark).rstrip('/')}/corpus-{uuid.uuid4().hex}"
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        path = f"{folder}/{name}"
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs

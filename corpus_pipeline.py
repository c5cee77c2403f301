"""Prepare a corpus of documents for language-model training.

Low-quality documents, exact copies and near copies are dropped, the rest is
sampled to even out sources, languages and topics, and packed into sequences of
token ids. Each stage reads what the one before it wrote.
"""

from pyspark.sql import DataFrame, SparkSession

from loadgate.llm import exact_dedup, mixing, packing, quality_rules, simhash
from loadgate.llm.common import stored
from loadgate.plans.tables import table


def filter_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that pass the current quality policy."""
    return quality_rules.drop_rejected(docs)


def drop_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each distinct text."""
    return exact_dedup.drop_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return simhash.drop_near_duplicates(docs)


def sample_mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents sampled so that sources, languages and topics are more even."""
    return mixing.sample_mix(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of the documents with their places in sequences of 2048 tokens."""
    return packing.pack_tokens(docs)


STAGES = [
    ("quality rules", filter_quality),
    ("exact deduplication", drop_copies),
    ("near-duplicate removal", drop_near_copies),
    ("mixing", sample_mix),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``, each written before the next begins."""
    docs = table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs

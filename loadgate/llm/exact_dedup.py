"""Exact deduplication against a persistent index of text digests.

The index is a table bucketed and sorted by digest. A new batch is reduced to
one row per distinct text, anti-joined with the index by sort-merge join (the
index side is read in place, without a shuffle) and what is new is appended.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loadgate.llm.common import (SPACE, chosen_rows, first_row, is_row, join_groups, keep_documents, row_identity,
                                 stored, whole_text)
from loadgate.plans.tables import table
from loadgate.session import new_run_dir

BUCKETS = 64


def text_digest(text: Column) -> Column:
    """SHA-256 (hex) of the text with each run of white space replaced by one space."""
    return F.sha2(F.regexp_replace(text, SPACE + "+", " ").cast("binary"), 256)


def exact_digest(text: Column) -> Column:
    """SHA-256 (hex) of the text as it is."""
    return F.sha2(text.cast("binary"), 256)


class DigestIndex:
    """Digests of all texts seen so far, kept below ``path`` in ``buckets`` buckets.

    Opening an existing path continues that index; its number of buckets and its
    ``digest``, which decides what counts as the same text, must stay the same.
    One writer at a time.
    """

    def __init__(self, spark: SparkSession, path: str, buckets: int = BUCKETS, digest: Callable[[Column], Column] = text_digest):
        self.spark = spark
        self.digest = digest
        self.name = "digest_index_" + hashlib.sha256(path.encode()).hexdigest()[:16]
        spark.sql(f"""
            CREATE TABLE IF NOT EXISTS {self.name} (digest STRING, keep_id BIGINT)
            USING parquet CLUSTERED BY (digest) SORTED BY (digest) INTO {int(buckets)} BUCKETS
            LOCATION '{path.replace("'", "''")}'""")

    def rows(self) -> DataFrame:
        return self.spark.table(self.name)

    def add(self, batch: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
        """Add a batch and return its rows with the row of each text that stays.

        Returns the id, the identity of the row (``common.row_identity``),
        ``text_sha256``, ``keep_id``, ``group_size`` (rows of the batch with
        that text) and ``kept``. Of equal texts, the first batch wins, and within
        a batch the smallest id; null ids come last. A null text counts as
        empty. Rows that repeat id and text are one document and share
        ``kept``. Adding a batch again gives the same answer and changes nothing,
        so a job that failed after the append can be rerun.
        """
        rows = stored(batch.select(F.col(id_column).alias("doc_id"), *row_identity(id_column, text_column),
                                   self.digest(whole_text(text_column)).alias("text_sha256")), "digests")
        # Stored, because Spark would otherwise move the anti-join below the aggregate and shuffle every copy of a text.
        groups = stored(rows.groupBy("text_sha256").agg(first_row().alias("first"), F.count("*").alias("group_size")), "distinct-digests")
        known = self.rows().hint("merge")
        fresh = groups.join(known, F.col("text_sha256") == F.col("digest"), "left_anti")
        fresh.select(F.col("text_sha256").alias("digest"), F.col("first.id").alias("keep_id")).write.insertInto(self.name)
        stays = groups.join(self.rows().hint("merge"), F.col("text_sha256") == F.col("digest")).drop("digest")
        return join_groups(rows, stored(stays, "digest-groups"), "text_sha256", "group_size").withColumn(
            "kept", is_row("first") & F.col("first.id").eqNullSafe(F.col("keep_id"))).drop("first")

    def add_new(self, batch: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
        """Add a batch and return the documents whose text the index lacked, one for each text, columns unchanged.

        Unlike :meth:`add`, adding a batch again returns nothing.
        """
        rows = batch.select(*row_identity(id_column, text_column), F.col(id_column), self.digest(whole_text(text_column)).alias("digest"))
        firsts = stored(rows.groupBy("digest").agg(first_row(id_column).alias("first")), "distinct-digests")
        fresh = stored(firsts.join(self.rows().hint("merge"), "digest", "left_anti"), "new-digests")
        fresh.select("digest", F.col("first.id").alias("keep_id")).write.insertInto(self.name)
        return keep_documents(batch, fresh.select("first.*"), id_column, text_column)


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the document that stays for its text, from a fresh index."""
    index = DigestIndex(spark, new_run_dir(spark, "digest-index"))
    return index.add(table(spark, data_dir, "documents")).select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def drop_copies(docs: DataFrame, index: DigestIndex | None = None) -> DataFrame:
    """One document of each distinct text that ``index`` (by default a fresh one) has not seen, columns unchanged."""
    index = index or DigestIndex(docs.sparkSession, new_run_dir(docs.sparkSession, "digest-index"))
    return keep_documents(docs, chosen_rows(index.add(docs).filter("kept")))

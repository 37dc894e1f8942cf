"""Exact deduplication against a persistent index of text digests.

The index is a table bucketed and sorted by digest.  New documents are grouped by digest, the
groups that the index does not know yet are found by a sort-merge anti-join that reads the
index bucket by bucket without shuffling it, and those are appended.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.joins import materialize
from ..session import checkpoint_root

#: Texts per bucket of an index that is expected to stay as large as its first documents; one task sorts a bucket.
BUCKET_TEXTS, LEAST_BUCKETS = 1 << 20, 16


def normalized(text):
    """Text column with every run of ASCII white space made one space; null becomes empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " ")


class DigestIndex:
    """Digests of all texts seen so far, each with the id of the document that stays.

    ``table`` names the index in the session's catalog, and ``path`` is a folder that all executors
    share.  Later sessions can open the index again, also where the catalog does not outlive one.
    """

    def __init__(self, spark: SparkSession, table: str, path: str, buckets: int):
        self.spark, self.table, self.buckets = spark, table, buckets
        spark.sql(f"CREATE TABLE IF NOT EXISTS {table} (digest STRING, keep_id BIGINT) USING parquet "
                  f"CLUSTERED BY (digest) SORTED BY (digest) INTO {buckets} BUCKETS LOCATION '{path}'")

    def close(self) -> None:
        """Take the index out of the catalog; its files stay and can be opened again."""
        self.spark.sql(f"DROP TABLE {self.table}")

    def entries(self) -> DataFrame:
        return self.spark.table(self.table)

    def add(self, docs: DataFrame) -> DataFrame:
        """Register new documents and tell which of them stay.

        Returns ``doc_id``, ``keep_id``, ``group_size`` (rows of ``docs`` with an equal text),
        ``kept`` and ``text_sha256`` for every row of ``docs``.  Of equal texts in ``docs`` the one
        with the smallest id stays, unless the index already has the text from an earlier call:
        then that earlier document stays.  Adding the same documents again changes nothing.

        Null and empty texts are equal.  Null ids are passed over when the smallest is taken; a
        row with a null id is kept only if all rows with its text have none.  Repeated rows share
        one result.
        """
        rows = materialize(docs.select("doc_id", F.sha2(normalized(F.col("text")), 256).alias("text_sha256")))
        groups = materialize(rows.groupBy("text_sha256").agg(
            F.min("doc_id").alias("first_id"), F.count("*").alias("group_size")))
        known = self.entries().hint("merge")
        new = groups.join(known, F.col("text_sha256") == F.col("digest"), "left_anti")
        (new.select(F.col("text_sha256").alias("digest"), F.col("first_id").alias("keep_id"))
            .repartition(self.buckets, "digest").write.insertInto(self.table))
        # An aggregate in between would keep Spark from splitting the rows of a very common text.
        stays = materialize(groups.join(self.entries().hint("merge"), F.col("text_sha256") == F.col("digest"))
                            .select("text_sha256", "keep_id", "group_size"))
        return rows.join(stays, "text_sha256").select(
            "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256")


def unique_documents(spark: SparkSession, folder: str) -> DataFrame:
    """For every document, the document with an equal text that stays; starts a new index."""
    docs, name = spark.read.parquet(f"{folder}/documents.parquet"), f"text_digests_{uuid.uuid4().hex}"
    index = DigestIndex(spark, name, f"{checkpoint_root(spark)}/{name}", max(LEAST_BUCKETS, docs.count() // BUCKET_TEXTS))
    found = index.add(docs)
    index.close()
    return found

"""Exact deduplication against a persistent index of text digests.

The index is a table bucketed and sorted by digest.  New documents are reduced
to one row per digest, matched against the index by a sort-merge anti join that
reads the index without a shuffle, and what is new is appended.  The index can
be opened again by a later session, so a corpus can arrive in many loads.
"""

from __future__ import annotations

import hashlib
import uuid

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from vetting.llm.tables import attach, remove, saved
from vetting.session import work_dir

#: Holds an index's number of buckets; Spark's readers skip names that start with an underscore.
BUCKETS_FILE = "_buckets"


@F.pandas_udf(StringType())
def text_digest(text: pd.Series) -> pd.Series:
    """Lower-case hex SHA-256 of a text with A-Z lower-cased; NULL counts as empty."""
    return text.map(lambda t: hashlib.sha256((t or "").encode("utf-8", "replace").lower()).hexdigest())


class DigestIndex:
    """Digests of the documents kept so far: ``digest``, ``keep_id``, ``group_size`` and ``load`` when first seen."""

    def __init__(self, spark: SparkSession, path: str, buckets: int | None = None):
        """Open the index stored at ``path``, or start one with as many ``buckets`` as the session has shuffle partitions.

        An index keeps the number of buckets it was started with, whatever is
        given later.  Only for one whose folder does not tell that number must
        ``buckets`` name it.
        """
        self.spark, self.path = spark, path
        self.table = f"digest_index_{uuid.uuid4().hex}"
        buckets = self._stored_buckets(buckets)
        spark.sql(f"CREATE TABLE {self.table} (digest STRING, keep_id BIGINT, group_size BIGINT, load STRING) USING parquet "
                  f"CLUSTERED BY (digest) SORTED BY (digest) INTO {buckets} BUCKETS LOCATION '{path}'")
        self.buckets = buckets

    def _stored_buckets(self, buckets: int | None) -> int:
        """The number of buckets stored with the index; where there is none, ``buckets`` or the default is stored."""
        new_path = self.spark._jvm.org.apache.hadoop.fs.Path
        folder, file = new_path(self.path), new_path(f"{self.path}/{BUCKETS_FILE}")
        store = folder.getFileSystem(self.spark._jsc.hadoopConfiguration())
        if store.exists(file):
            stream = store.open(file)
            try:
                return stream.readInt()
            finally:
                stream.close()
        if not buckets and store.exists(folder) and len(store.listStatus(folder)):
            raise ValueError(f"{self.path} does not tell its number of buckets; give the one it was started with")
        buckets = buckets or int(self.spark.conf.get("spark.sql.shuffle.partitions"))
        stream = store.create(file, False)
        try:
            stream.writeInt(buckets)
        finally:
            stream.close()
        return buckets

    def entries(self) -> DataFrame:
        return self.spark.table(self.table)

    def close(self) -> None:
        """Take the table out of the session's catalog; its files stay at ``path``."""
        self.spark.sql(f"DROP TABLE IF EXISTS {self.table}")

    def add(self, docs: DataFrame, load: str | None = None) -> DataFrame:
        """Append what ``docs`` (``doc_id``, ``text``) has new and return the verdict on every row.

        Texts are equal when they are identical after lower-casing A-Z.  Of
        equal texts in ``docs`` the row with the largest doc_id stays, unless
        the index holds the text from an earlier load; then none of them does
        and ``keep_id`` names the document that was kept then.  Returns
        ``doc_id``, ``keep_id``, ``group_size`` (rows of ``docs`` with the
        text), ``kept`` and ``text_sha256``.

        ``load`` names the load.  If storing its verdicts fails after the index
        was written, the same documents can be added again under the same name:
        what the index has from that load does not count as earlier.

        NULL counts as an empty text.  Of fully repeated rows every one is
        marked as kept, since doc_id is all that tells rows apart.  Where no
        row of a group has a doc_id, ``keep_id`` is NULL and its rows stay.
        """
        rows = saved(docs.select(F.col("doc_id").cast("long").alias("doc_id"), text_digest(F.col("text").cast("string")).alias("digest")), "digests")
        groups = saved(rows.groupBy("digest").agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size")), "digest-groups")
        load = load or uuid.uuid4().hex
        earlier_loads = self.entries().where(~F.col("load").eqNullSafe(F.lit(load)))
        known = earlier_loads.select("digest", F.col("keep_id").alias("earlier_id"), F.lit(True).alias("earlier"))
        groups = saved(groups.join(known.hint("merge"), "digest", "left"), "digest-verdicts")
        new = groups.join(self.entries().hint("merge"), "digest", "left_anti").select("digest", "keep_id", "group_size", F.lit(load).alias("load"))
        (new.repartition(self.buckets, "digest").write.mode("append").format("parquet")
         .bucketBy(self.buckets, "digest").sortBy("digest").saveAsTable(self.table))
        earlier = F.coalesce("earlier", F.lit(False))
        return attach(rows, groups, "digest", "group_size").select(
            "doc_id", F.when(earlier, F.col("earlier_id")).otherwise(F.col("keep_id")).alias("keep_id"), "group_size",
            (~earlier & F.col("doc_id").eqNullSafe(F.col("keep_id"))).alias("kept"), F.col("digest").alias("text_sha256"))


def deduplicate(docs: DataFrame) -> DataFrame:
    """The verdict of a new index on every row of ``docs``; see ``DigestIndex.add``."""
    spark = docs.sparkSession
    folder = work_dir(spark, "digest-index")
    index = DigestIndex(spark, folder)
    try:
        return index.add(docs)
    finally:
        index.close()
        remove(spark, folder)

"""A stored table that batches of changes keep up to date.

The table is cut into buckets by the hash of its key.  An update reads and writes only the
buckets that hold changed keys, and then publishes a list of the folder each bucket is
in now.  Readers take the newest list, so they never see half an update, and an
update that failed leaves nothing behind that counts.

Every update carries a number, such as a stream's batch number.  One that isn't higher
than the last published number has been applied before and is left out.  Folders of
earlier versions stay readable until whoever runs the store removes them.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

BUCKETS = 64


class StoredTable:
    """The table at ``root`` with columns ``schema``, bucketed by ``key``.

    ``buckets`` must stay the same for a stored table; choose it so that a bucket of the
    full table is a few hundred megabytes.
    """

    def __init__(self, spark: SparkSession, root: str, schema: str, key: Sequence[str], buckets: int = BUCKETS):
        self.spark, self.root, self.schema, self.buckets = spark, root.rstrip("/"), schema, buckets
        self.bucket = F.pmod(F.xxhash64(*key), F.lit(buckets)).cast("int")

    def _published(self) -> tuple[int, dict[int, str]]:
        """The last update's number (-1 without any) and the folder of each bucket that has rows."""
        marks = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{self.root}/versions/*/_SUCCESS")
        store = marks.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        versions = sorted(found.getPath().getParent().getName() for found in store.globStatus(marks) or [])
        if not versions:
            return -1, {}
        rows = self.spark.read.schema("bucket int, folder string").parquet(f"{self.root}/versions/{versions[-1]}").collect()
        return int(versions[-1].split("-")[0]), {row["bucket"]: row["folder"] for row in rows}

    def last_update(self) -> int:
        """The number of the last update, or -1."""
        return self._published()[0]

    def _read(self, folders: dict[int, str]) -> DataFrame:
        paths = [f"{self.root}/data/{folder}/bucket={bucket}" for bucket, folder in sorted(folders.items())]
        return self.spark.read.schema(self.schema).parquet(*paths) if paths else self.spark.createDataFrame([], self.schema)

    def read(self) -> DataFrame:
        """The current table."""
        return self._read(self._published()[1])

    def read_for(self, keys: DataFrame) -> DataFrame:
        """The current rows of the buckets that hold the keys of ``keys``; it has the key columns."""
        folders = self._published()[1]
        return self._read({b: folders[b] for b in self._touched(keys) if b in folders})

    def _touched(self, rows: DataFrame) -> list[int]:
        return [row["bucket"] for row in rows.select(self.bucket.alias("bucket")).distinct().collect()]

    def update(self, number: int, changes: DataFrame, merge: Callable[[DataFrame, DataFrame], DataFrame]) -> None:
        """Replace the buckets that ``changes`` touches by ``merge(their current rows, changes)``.

        ``changes`` may be evaluated twice, so it must give the same rows each time.
        """
        last, folders = self._published()
        if number <= last:
            return
        # An empty table has nothing to replace.
        touched = self._touched(changes) if folders else []
        merged = merge(self._read({b: folders[b] for b in touched if b in folders}), changes)
        attempt = f"{number:012d}-{uuid.uuid4().hex}"
        if touched or not folders:
            rows = merged.withColumn("bucket", self.bucket).hint("rebalance", "bucket")
            rows.write.partitionBy("bucket").parquet(f"{self.root}/data/{attempt}")
            written = self.spark.read.schema(f"{self.schema}, bucket int").parquet(f"{self.root}/data/{attempt}")
            filled = {row["bucket"]: attempt for row in written.select("bucket").distinct().collect()}
            folders = {b: folder for b, folder in folders.items() if b not in touched} | filled
        listed = self.spark.createDataFrame(sorted(folders.items()), "bucket int, folder string")
        listed.coalesce(1).write.parquet(f"{self.root}/versions/{attempt}")

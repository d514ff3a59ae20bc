"""Where jobs publish their tables, models and stream checkpoints.

All outputs live under one shared folder that every executor can reach:
``spark.sentimill.warehouse`` when set, otherwise a ``sentimill`` folder in
the cluster's ``spark.checkpoint.dir``.  Paths carry a short digest of the
input folder, so jobs over different inputs never mix.

Outputs are versioned and append-only: every run of a job writes a new
``run=<time>-<id>`` folder of its table (or model), and the newest run is
the current one (``read_latest``, ``latest_model_path``).  A re-run
therefore replaces what readers see without deleting anything, an
interrupted write never damages the previous version, and earlier versions
stay readable until an operator expires them.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

WAREHOUSE_CONF = "spark.sentimill.warehouse"


def checkpoint_root(spark: SparkSession) -> str:
    """The cluster checkpoint folder; raises if unset."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder shared by all executors"
        )
    return root.rstrip("/")


def warehouse(spark: SparkSession) -> str:
    """Root folder of published tables, models and stream runs."""
    explicit = spark.conf.get(WAREHOUSE_CONF, None)
    return explicit.rstrip("/") if explicit else f"{checkpoint_root(spark)}/sentimill"


def source_key(tables_dir: str) -> str:
    """Short digest naming an input folder."""
    return hashlib.sha1(tables_dir.rstrip("/").encode("utf-8")).hexdigest()[:12]


def new_run_id() -> str:
    """Sortable, unique run id: UTC time to the microsecond plus a random suffix."""
    return f"{dt.datetime.now(dt.timezone.utc):%Y%m%d%H%M%S%f}-{uuid.uuid4().hex[:8]}"


def table_root(spark: SparkSession, name: str, tables_dir: str) -> str:
    """Folder holding every version of a published table."""
    return f"{warehouse(spark)}/tables/{name}/{source_key(tables_dir)}"


def model_root(spark: SparkSession, name: str, tables_dir: str) -> str:
    """Folder holding every version of a saved model."""
    return f"{warehouse(spark)}/models/{name}/{source_key(tables_dir)}"


def fresh_run_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder for one run of a stream or an incremental job."""
    return f"{warehouse(spark)}/runs/{name}/{new_run_id()}"


def continued_run_dir(spark: SparkSession, name: str, tables_dir: str, table: DataFrame) -> str:
    """The folder in which the last run over ``table`` left off, or a new one.

    A run can go on as long as the files it has read are still there and unchanged, so new
    files may be added to the table.
    """
    root = f"{warehouse(spark)}/runs/{name}/{source_key(tables_dir)}"
    files = table.select("_metadata.file_path", "_metadata.file_size", "_metadata.file_modification_time").distinct()
    try:
        known = spark.read.parquet(f"{root}/inputs")
        last = known.agg(F.max("run")).first()[0]
        changed = known.where(F.col("run") == last).drop("run").join(files, files.columns, "left_anti")
        run = last if changed.isEmpty() else new_run_id()
    except AnalysisException:
        run = new_run_id()
    files.withColumn("run", F.lit(run)).write.mode("append").parquet(f"{root}/inputs")
    return f"{root}/run={run}"


def publish(df: DataFrame, spark: SparkSession, name: str, tables_dir: str) -> DataFrame:
    """Write ``df`` as a new version of the named table and return that version."""
    path = f"{table_root(spark, name, tables_dir)}/run={new_run_id()}"
    df.write.parquet(path)
    return spark.read.parquet(path)


def read_latest(spark: SparkSession, name: str, tables_dir: str) -> DataFrame | None:
    """The newest complete version of a published table, even if it has no rows, or ``None`` if there is none.

    A version counts once its write has been committed, which the ``_SUCCESS`` file shows.
    """
    marks = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{table_root(spark, name, tables_dir)}/run=*/_SUCCESS")
    store = marks.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    runs = sorted(str(found.getPath().getParent()) for found in store.globStatus(marks) or [])
    return spark.read.parquet(runs[-1]) if runs else None


def input_state(table: DataFrame) -> str:
    """A digest of a table's files with their sizes and times; it changes when the table does."""
    files = table.select("_metadata.file_path", "_metadata.file_size", "_metadata.file_modification_time").distinct()
    row = files.agg(F.count("*").alias("n"), F.bit_xor(F.xxhash64(*files.columns)).alias("state")).first()
    return f"{row['n']}:{row['state']}"


def save_model(model, spark: SparkSession, name: str, tables_dir: str, inputs: str = "") -> str:
    """Save a fitted model as a new version and record it, with the state of its inputs, in the model's registry."""
    run = new_run_id()
    root = model_root(spark, name, tables_dir)
    path = f"{root}/run={run}"
    model.write().save(path)
    spark.createDataFrame([(run, path, inputs)], "run string, path string, inputs string").write.mode("append").parquet(f"{root}/registry")
    return path


def latest_model_path(spark: SparkSession, name: str, tables_dir: str, inputs: str = "") -> str | None:
    """Path of the newest version of a model that was fitted on ``inputs``, or ``None``."""
    try:
        registry = spark.read.parquet(f"{model_root(spark, name, tables_dir)}/registry")
    except AnalysisException:
        return None
    row = registry.where(F.col("inputs") == inputs).orderBy(F.desc("run")).select("path").first()
    return row["path"] if row else None

"""Session helpers: a configured local session for tools and tests, and code shipping.

Callers normally own their session.  ``build_session`` is a convenience for
command-line runs and tests; it pins UTC, keeps adaptive execution on and
the web UI off, and sets the checkpoint folder it is given only when the
cluster configures none.

``ship_package`` makes the Python workers able to import this package (the
stemmer, the CSV record splitter and the sketch summaries run inside Arrow
UDFs) by distributing its modules with ``SparkContext.addPyFile``.
"""

from __future__ import annotations

import glob
import os
import tempfile
import threading
import zipfile

from pyspark.sql import SparkSession

_PACKAGE_DIR = os.path.dirname(os.path.abspath(__file__))
_SHIPPED_CONF = "spark.sentimill.shipped"
_lock = threading.Lock()


def build_session(
    master: str = "local[*]",
    app_name: str = "sentimill",
    shuffle_partitions: int = 8,
    checkpoint_dir: str | None = None,
    driver_memory: str = "8g",
) -> SparkSession:
    """A local or cluster session configured for these jobs."""
    builder = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.driver.memory", driver_memory)
    )
    spark = builder.getOrCreate()
    if not spark.conf.get("spark.checkpoint.dir", None):
        if not checkpoint_dir:
            raise ValueError("spark.checkpoint.dir is unset: pass checkpoint_dir, a folder every executor can reach")
        spark.conf.set("spark.checkpoint.dir", checkpoint_dir)
    spark.sparkContext.setCheckpointDir(spark.conf.get("spark.checkpoint.dir"))
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def ship_package(spark: SparkSession) -> None:
    """Make ``sentimill`` importable in Python workers (once per session).

    The package's modules are sent as one zip file, which works in local mode
    and on clusters alike; Python workers put it on their import path.
    """
    with _lock:
        if spark.conf.get(_SHIPPED_CONF, "false") == "true":
            return
        modules = os.path.join(tempfile.mkdtemp(prefix="sentimill-modules-"), "sentimill.zip")
        with zipfile.ZipFile(modules, "w") as packed:
            for path in sorted(glob.glob(os.path.join(_PACKAGE_DIR, "**", "*.py"), recursive=True)):
                packed.write(path, os.path.relpath(path, os.path.dirname(_PACKAGE_DIR)))
        try:
            spark.sparkContext.addPyFile(modules)
        except Exception as exc:
            # Another session on the same context may have registered it already.
            if "already" not in str(exc).lower():
                raise
        spark.conf.set(_SHIPPED_CONF, "true")

"""Written intermediate tables and other helpers shared by the corpus operators."""

from __future__ import annotations

import uuid

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sentimill.plans.storage import checkpoint_root


def shared_path(df: DataFrame, purpose: str) -> str:
    """A new, unique path in the checkpoint folder that all executors share."""
    return f"{checkpoint_root(df.sparkSession)}/corpus/{purpose}-{uuid.uuid4().hex}"


def written(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` to the shared folder and read it back.

    Cuts the lineage: what is built on the result survives lost executors
    without computing ``df`` again.
    """
    path = shared_path(df, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def join_groups(rows: DataFrame, groups: DataFrame, key: str, spread: str, ways: int = 8) -> DataFrame:
    """Inner join of many rows with one narrow row per ``key``, however large a group is.

    A hot key's rows are dealt over ``ways`` tasks by the hash of column
    ``spread``, and each group's row is sent to all of them.
    """
    salted = rows.withColumn("_way", F.pmod(F.xxhash64(spread), F.lit(ways)).cast("int"))
    copies = groups.withColumn("_way", F.explode(F.sequence(F.lit(0), F.lit(ways - 1))))
    return salted.join(copies, [key, "_way"]).drop("_way")


def tiles(entries: DataFrame, group: str, key: str, most: int, weight: Column | None = None) -> DataFrame:
    """``entries`` dealt to pairs of blocks of their ``group``, so that any two of a group meet exactly once.

    A block holds ``most`` entries or, with ``weight``, such a sum of it.  Adds the entry's
    ``block`` and the tile's blocks ``one`` and ``other``; a tile is then a group of its own.
    """
    total = F.sum(weight) if weight is not None else F.count("*")
    large = written(entries.groupBy(group).agg(F.ceil(total / most).cast("int").alias("blocks")).where(F.col("blocks") > 1), "large-groups")
    if large.isEmpty():
        return entries.withColumns({name: F.lit(0) for name in ("block", "one", "other")})
    placed = entries.join(F.broadcast(large) if large.count() <= 100_000 else large, group, "left")
    blocks = F.coalesce("blocks", F.lit(1))
    placed = placed.withColumn("block", F.pmod(F.xxhash64(key), blocks).cast("int"))
    placed = placed.withColumn("_met", F.explode(F.sequence(F.lit(0), blocks - 1)))
    return placed.withColumns({"one": F.least("block", "_met"), "other": F.greatest("block", "_met")}).drop("blocks", "_met")


def join_linked(group: np.ndarray, rows: np.ndarray, columns: np.ndarray, linked: np.ndarray) -> None:
    """Give linked rows and columns of a matrix of truth values the same, smallest number in ``group``."""
    for k in np.flatnonzero(linked.any(axis=1)):
        joined = np.unique(group[np.append(columns[linked[k]], rows[k])])
        if len(joined) > 1:
            group[np.isin(group, joined)] = joined[0]


def held_out(key: str) -> Column:
    """Whether a row is kept from training: a fixed quarter, by a checksum of its key."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % 4 == 2


def sample_keys(labelled: DataFrame, key: str, by: str, most: int, ways: int = 64) -> DataFrame:
    """At most ``most`` rows for each value of ``by``, chosen by a hash of ``key``.

    The same keys are chosen however the rows are spread.  Rows of a group are first chosen in
    ``ways`` parts by themselves, then among the chosen, so no task gets a whole group.
    """
    hashed = labelled.withColumns({"_hash": F.xxhash64(key), "_part": F.pmod(F.xxhash64(key, F.lit("part")), F.lit(ways))})
    for parts in ([by, "_part"], [by]):
        order = Window.partitionBy(*parts).orderBy("_hash", key)
        hashed = hashed.withColumn("_nth", F.row_number().over(order)).where(F.col("_nth") <= most)
    return hashed.drop("_nth", "_hash", "_part")

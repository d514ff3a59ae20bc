"""Near-duplicate vectors through a pivot-permutation index.

1. Equal vectors with equal labels form one class, which is compared once.
2. Every class is described by the reference points (pivots) nearest to it: the
   first few in order, and the set of the nearest 24 of 64.  Vectors that are close
   to each other have nearly the same ones.
3. Each class is stored in the inverted list of its nearest pivot and looks into
   the lists of its next ones.  A pair is retrieved there if one of both is stored in the
   list and they share at least 18 of their 24 pivots.  Up to here no vector is moved.
4. The vectors of retrieved pairs follow to their lists, where their cosines decide.

Long lists are cut into blocks, and each pair of blocks is a task's work of its own.
Tasks return a count and one link for each vector, never pairs, so a list may hold a
third of all rows.  The work in a group of vectors that are all linked still grows with
the square of its size, as each link is counted.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sentimill.llm.near_duplicates import components
from sentimill.llm.tables import join_groups, join_linked, tiles, written
from sentimill.llm.vectors import finite, matrix
from sentimill.session import ship_package
from sentimill.sources.tables import read_table

# The pivots whose sets are compared; how many are in a set, and how many close vectors share at least.
COMPARED, NEAREST, SHARED = 64, 24, 18
# The lists that a vector looks into, its own included.
LISTS = 4
# One pivot for so many rows, within these limits; each is chosen from so many sampled rows.
ROWS_PER_PIVOT, MOST_PIVOTS, SAMPLED = 2000, 4096, 16
# Vectors of a list that are compared with each other at once.
BLOCK = 2048


def unit(vectors: np.ndarray) -> np.ndarray:
    """The rows scaled to length 1; zeros stay."""
    norms = np.linalg.norm(vectors, axis=1, keepdims=True)
    return vectors / np.where(norms > 0, norms, 1)


def choose_pivots(sample: np.ndarray, wanted: int) -> np.ndarray:
    """Unit vectors from ``sample`` that lie apart from each other, filled up with random directions."""
    chosen = np.zeros((0, sample.shape[1]))
    for vector in unit(sample):
        if len(chosen) == wanted:
            break
        if vector.any() and (chosen @ vector).max(initial=-1) < 0.9:
            chosen = np.vstack((chosen, vector))
    fill = np.random.default_rng(13).normal(size=(wanted - len(chosen), sample.shape[1]))
    return np.vstack((chosen, unit(fill)))


def described(rows: DataFrame, pivots: np.ndarray) -> DataFrame:
    """``rows`` (``key, label, vector``) with ``same``, a checksum of label and vector, and the nearest pivots.

    ``near`` lists the first few, ``pivots`` has a bit for each of the set.  All are null
    for rows whose vector is null or zero.
    """

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists, labels = batch.column("vector"), batch.column("label").to_pylist()
            vectors = matrix(lists)[:, : pivots.shape[1]]
            near, sets = np.zeros((len(vectors), LISTS), np.int32), np.zeros(len(vectors), np.uint64)
            for start in range(0, len(vectors), 1024):
                part = slice(start, start + 1024)
                cosines = vectors[part] @ pivots[:, : vectors.shape[1]].T
                first = np.argpartition(-cosines, LISTS, axis=1)[:, :LISTS]
                near[part] = np.take_along_axis(first, np.argsort(-np.take_along_axis(cosines, first, axis=1), axis=1), axis=1)
                nearest = np.argpartition(-cosines[:, :COMPARED], NEAREST, axis=1)[:, :NEAREST]
                sets[part] = np.bitwise_or.reduce(np.uint64(1) << nearest.astype(np.uint64), axis=1)
            values, offsets = lists.flatten().to_numpy(zero_copy_only=False), np.concatenate(([0], np.cumsum(np.diff(lists.offsets.to_numpy()))))
            same = [
                xxhash.xxh3_128_digest(repr(label).encode() + values[start:end].tobytes()) if used else None
                for label, start, end, used in zip(labels, offsets, offsets[1:], matrix(lists).any(axis=1))
            ]
            unused = np.array([s is None for s in same], bool)
            columns = [
                pa.array(same, pa.binary()),
                pa.FixedSizeListArray.from_arrays(near.ravel(), LISTS).cast(pa.list_(pa.int32())),
                pa.array(sets.view(np.int64), mask=unused),
            ]
            yield pa.RecordBatch.from_arrays([*batch.columns, *columns], [*batch.schema.names, "same", "near", "pivots"])

    kinds = ", ".join(f"{field.name} {field.dataType.simpleString()}" for field in rows.schema)
    return rows.mapInArrow(work, f"{kinds}, same binary, near array<int>, pivots long")


def retrieved(tile: pa.Table) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For some rows of a tile at a time, which others they share a list and enough pivots with.

    Yields the places of the rows, of those compared with them, and a matrix of truth
    values.  Each pair comes once.
    """
    pivot, one, other = (tile.column(name)[0].as_py() for name in ("pivot", "one", "other"))
    block, sets = tile.column("block").to_numpy(), tile.column("pivots").to_numpy().view(np.uint64)
    stored = matrix(tile.column("near"))[:, 0] == pivot
    rows, columns = np.flatnonzero(block == one), np.flatnonzero(block == other)
    for start in range(0, len(rows), 256):
        part = rows[start : start + 256]
        found = np.bitwise_count(sets[part][:, None] & sets[columns]) >= SHARED
        found &= stored[part][:, None] | stored[columns]
        if one == other:
            found &= part[:, None] < columns
        yield part, columns, found


def with_partners(tile: pa.Table) -> pa.Table:
    """The entries of a tile that are in a retrieved pair."""
    partners = np.zeros(tile.num_rows, bool)
    for rows, columns, found in retrieved(tile):
        partners[rows] |= found.any(axis=1)
        partners[columns] |= found.any(axis=0)
    return tile.filter(pa.array(partners)).drop_columns(["block", "one", "other"])


def linked(tile: pa.Table, least_cosine: float) -> pa.Table:
    """``same, doc, links, a``: how many vectors each one is linked to in a tile, and one that is linked with it.

    A pair that meets in the lists of both its nearest pivots counts in the first.
    Members of a component of the tile all name the same one.
    """
    pivot, near, copies = tile.column("pivot")[0].as_py(), matrix(tile.column("near")), tile.column("copies").to_numpy()
    vectors = unit(matrix(tile.column("vector")))
    links, group = np.zeros(tile.num_rows, np.int64), np.arange(tile.num_rows)
    for rows, columns, found in retrieved(tile):
        found &= vectors[rows] @ vectors[columns].T >= least_cosine
        join_linked(group, rows, columns, found)
        k, m = np.nonzero(found)
        a, b = rows[k], columns[m]
        a_first, b_first = near[a, 0], near[b, 0]
        elsewhere = np.where(a_first == pivot, b_first, a_first)
        # Whether the pair also meets in the other one's list, and that one comes first.
        meets = (near[np.where(a_first == pivot, a, b)] == elsewhere[:, None]).any(axis=1)
        counted = ~(meets & (elsewhere < pivot))
        np.add.at(links, a[counted], copies[b[counted]])
        np.add.at(links, b[counted], copies[a[counted]])
    names = tile.column("doc")
    columns = {"same": tile.column("same"), "doc": names, "links": pa.array(links), "a": names.take(pa.array(group))}
    joined = (links > 0) | np.isin(group, group[group != np.arange(len(group))])
    return pa.table(columns).filter(pa.array(joined))


def similar_vectors(
    vectors: DataFrame, key: str = "vec_id", vector: str = "embedding", label: str = "label", least_cosine: float = 0.98
) -> DataFrame:
    """Groups of near-duplicate vectors: ``key, n_links, component_id, kept``.

    Two rows are linked if their labels are equal and the cosine of their vectors
    is at least ``least_cosine`` (0.98 or more; the index is laid out for that).  No link below
    it is reported; of those at exactly 0.98, about 1 in 100 is missed, and hardly any of
    closer ones.  ``n_links`` counts the other rows linked to a row directly,
    ``component_id`` is the smallest key reachable over links, and that row is ``kept``.

    Rows with a null key or label, a null or zero vector, or a null or non-finite
    component are linked with nothing: they are kept and are their own component.
    Vectors of different lengths are compared as if the shorter ended in zeros, up to the
    length of the longest one sampled for the pivots.  Repeated rows of a key count as rows
    of their own.  An empty table gives an empty one.  Other columns are left out.
    """
    ship_package(vectors.sparkSession)
    usable = finite(vector) & F.col(key).isNotNull() & F.col(label).isNotNull()
    source = vectors.select(F.col(key).alias("key"), F.col(label).alias("label"), F.when(usable, F.col(vector)).alias("vector"))
    wanted = min(MOST_PIVOTS, max(COMPARED, source.count() // ROWS_PER_PIVOT))
    sample = source.where(F.col("vector").isNotNull()).orderBy(F.xxhash64("key"), "key").limit(SAMPLED * wanted)
    rows = written(described(source, choose_pivots(matrix(sample.select("vector").toArrow().column(0)), wanted)), "vectors")

    first = [F.any_value(name).alias(name) for name in ("label", "near", "pivots")]
    classes = rows.where(F.col("same").isNotNull()).groupBy("same").agg(F.min("key").alias("doc"), F.count("*").alias("copies"), *first)
    classes = written(classes, "classes")
    entries = classes.withColumn("pivot", F.explode("near")).withColumn("list", F.struct("label", "pivot"))
    tile = ["list", "one", "other"]
    kinds = {field.name: field.dataType.simpleString() for field in entries.schema}
    candidates = tiles(entries, "list", "same", BLOCK).groupBy(tile).applyInArrow(with_partners, ", ".join(f"{name} {kind}" for name, kind in kinds.items()))
    candidates = written(candidates.distinct(), "candidates")

    own = rows.select("same", F.col("key").alias("doc"), "vector")
    found = own.join(candidates.select("same", "doc").distinct(), ["same", "doc"], "left_semi").dropDuplicates(["same", "doc"])
    compared = tiles(candidates.join(found, ["same", "doc"]), "list", "same", BLOCK)
    names = f"same binary, doc {kinds['doc']}, links long, a {kinds['doc']}"
    links = written(compared.groupBy(tile).applyInArrow(lambda table: linked(table, least_cosine), names), "links")

    edges = links.select(F.least("a", "doc").alias("a"), F.greatest("a", "doc").alias("b")).where(F.col("a") != F.col("b")).distinct()
    groups = components(edges)
    counts = links.groupBy("same").agg(F.sum("links").alias("links"))
    grouped = classes.join(counts, "same", "left").join(groups, "doc", "left").where((F.col("copies") > 1) | F.col("links").isNotNull())
    others = (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links")
    grouped = written(grouped.select("same", others, F.coalesce("component", "doc").alias("component_id")), "groups")
    keys = rows.select("key", "same")
    answers = join_groups(keys.where(F.col("same").isNotNull()), grouped, "same", "key").distinct()
    component = F.coalesce("component_id", "key")
    return keys.join(answers, ["key", "same"], "left").select(
        F.col("key").alias(key),
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        component.alias("component_id"),
        F.coalesce(F.col("key") == component, F.lit(True)).alias("kept"),
    )


def embedding_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups of all embeddings."""
    return similar_vectors(read_table(spark, tables_dir, "embeddings"))

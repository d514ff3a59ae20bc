"""Near-duplicate documents through HyperMinHash sketches.

1. Every text becomes its set of distinct word shingles, hashed to 64 bits,
   and a sketch of that set: a fixed number of buckets, each with the leading
   zeros and first mantissa bits of its smallest hash.
2. Equal sets form one class, so exact copies never meet in pairs.
3. Bands of registers are hashed to buckets.  In each bucket all members are
   compared with a few of them (its landmarks), never all with all.  A pair goes on if
   the Jaccard similarity estimated from the sketches, corrected for chance
   collisions, is not clearly too low, and counts as a link only if the full
   sets confirm it.  Linked documents form components, and most are found here.
4. Buckets that still hold several components are searched completely.  First the
   sketches of members of different components are compared.  Documents that may be
   linked gather in groups, and there their full sets are compared.  Both happen in
   tiles of bounded size, whose tasks return one link for each document, never pairs.

With 20 bands of 4 registers, long documents at a similarity of exactly 0.8 share
no band or are estimated too low in 3 of 100,000 cases, nearly all for want of a
band, and more similar ones less often.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sentimill.llm.tables import join_groups, join_linked, tiles, written
from sentimill.llm.vectors import matrix
from sentimill.session import ship_package
from sentimill.sources.tables import read_table

BANDS, ROWS = 20, 4
REGISTERS = BANDS * ROWS
LANDMARKS = 2
# Sketches that a tile compares with as many others.  So many full sets fit, too, if they have 4,000 shingles on average.
BLOCK, USUAL_SET = 1024, 4000
# So many keys, at most, are sent to all tasks to pick out texts; for more, the texts are shuffled.
BROADCAST_KEYS = 1_000_000
MANTISSA_BITS = 10
HASH_BITS = 40
# Two unrelated minima agree in their leading zeros about once in three, and then by chance in the mantissa.
CHANCE = 1 / (3 * 2**MANTISSA_BITS)
# How far below the threshold an estimate may lie: over five standard errors at 80 registers.
SLACK = 0.25


def _mixed(x: np.ndarray) -> np.ndarray:
    """A bijective mix of 64-bit integers."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def shingle_set(text: str | None, size: int) -> np.ndarray:
    """Sorted distinct hashes of all runs of ``size`` words; of a shorter text, of all its words as one run.

    A-Z count as lower case; words end at ASCII white space.
    """
    words = text.encode("utf-8", "surrogatepass").lower().split() if text else []
    if not words:
        return np.zeros(0, np.uint64)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    size = min(size, len(words))
    runs = hashes[: len(words) - size + 1].copy()
    for k in range(1, size):
        runs = _mixed(runs) + hashes[k : len(words) - size + 1 + k]
    return np.unique(_mixed(runs))


def sketch(hashes: np.ndarray) -> np.ndarray:
    """HyperMinHash registers of a non-empty set.

    Each hash goes to one bucket, which keeps its minimum.  Buckets left
    empty are filled in further rounds with fresh hashes of the same set, so
    small sets have full sketches too.
    """
    smallest = np.full(REGISTERS, np.iinfo(np.uint64).max, np.uint64)
    done, step = 0, max(1, 4 * REGISTERS // len(hashes))
    while done == 0 or smallest.max() == np.iinfo(np.uint64).max:
        rounds = np.arange(done, done + step, dtype=np.uint64)[:, None]
        fresh = _mixed(hashes[None, :] + (rounds + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15))
        buckets = (fresh >> np.uint64(HASH_BITS)) % np.uint64(REGISTERS)
        # The round stands above the hash, so an earlier round wins.
        np.minimum.at(smallest, buckets.ravel().astype(np.int64), ((rounds << np.uint64(HASH_BITS)) | (fresh & np.uint64(2**HASH_BITS - 1))).ravel())
        done += step
    mantissa, exponent = np.frexp((smallest & np.uint64(2**HASH_BITS - 1)).astype(float))
    return ((HASH_BITS - exponent) << MANTISSA_BITS) + ((mantissa - 0.5) * 2 ** (MANTISSA_BITS + 1)).clip(0).astype(int)


def sketches(docs: DataFrame, key: str, text: str, size: int) -> DataFrame:
    """``doc, n, same, registers``: size, 128-bit hash and sketch of each document's shingle set."""

    def work(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            sets = [shingle_set(text, size) for text in batch["text"]]
            yield pd.DataFrame(
                {
                    "doc": batch["doc"],
                    "n": [len(s) for s in sets],
                    "same": [xxhash.xxh3_128_digest(s.tobytes()) for s in sets],
                    "registers": [sketch(s) if len(s) else [] for s in sets],
                }
            )

    ship_package(docs.sparkSession)
    kind = docs.schema[key].dataType.simpleString()
    rows = docs.select(F.col(key).alias("doc"), F.col(text).alias("text"))
    return rows.mapInPandas(work, f"doc {kind}, n long, same binary, registers array<int>")


def shingle_sets(docs: DataFrame, key: str, text: str, size: int) -> DataFrame:
    """``doc, shingles``: the full shingle set of each document."""

    def work(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"doc": batch["doc"], "shingles": [shingle_set(text, size).view(np.int64) for text in batch["text"]]})

    kind = docs.schema[key].dataType.simpleString()
    rows = docs.select(F.col(key).alias("doc"), F.col(text).alias("text"))
    return rows.mapInPandas(work, f"doc {kind}, shingles array<long>")


def shared_buckets(classes: DataFrame) -> DataFrame:
    """``band, doc, crowd``: the buckets of each sketch that hold other sketches too.

    ``crowd`` counts the members of all buckets of a document.  The text from which
    many others were edited shares most buckets with them and has the largest.
    """
    keys = F.transform(F.sequence(F.lit(0), F.lit(BANDS - 1)), lambda b: F.xxhash64(b, F.slice("registers", b * ROWS + 1, ROWS)))
    rows = classes.select(F.explode(keys).alias("band"), "doc")
    full = rows.groupBy("band").agg(F.count("*").alias("n")).where(F.col("n") > 1)
    met = join_groups(rows, full, "band", "doc")
    return met.select("band", "doc", F.sum("n").over(Window.partitionBy("doc")).alias("crowd"))


def candidate_pairs(members: DataFrame) -> DataFrame:
    """``a, b``: members of each bucket with its landmarks, each pair once.

    ``members`` has ``band, doc, crowd``.  One landmark is the member with the largest
    ``crowd``, the other comes first in a random order.  All buckets use the same order, so a large group
    meets the same few landmarks in every band.  They come from an aggregation that is
    summed up before the shuffle.
    """
    orders = [F.struct(-F.col("crowd"), F.xxhash64("doc")), F.struct(F.xxhash64("doc", F.lit("landmark")))]
    first = [F.min_by("doc", order).alias(f"m{k}") for k, order in enumerate(orders[:LANDMARKS])]
    buckets = members.groupBy("band").agg(*first).select("band", F.array_distinct(F.array(*[f"m{k}" for k in range(LANDMARKS)])).alias("landmarks"))
    met = join_groups(members, buckets, "band", "doc").select("doc", F.explode("landmarks").alias("mark"))
    return met.where(F.col("doc") != F.col("mark")).select(F.least("doc", "mark").alias("a"), F.greatest("doc", "mark").alias("b")).distinct()


def estimated_jaccard(a: Column, b: Column) -> Column:
    """Jaccard similarity estimated from two sketches, corrected for chance collisions."""
    equal = F.aggregate(F.zip_with(a, b, lambda x, y: (x == y).cast("int")), F.lit(0), lambda total, e: total + e)
    return (equal / REGISTERS - CHANCE) / (1 - CHANCE)


def likely(pairs: DataFrame, classes: DataFrame, percent: int) -> DataFrame:
    """Those of ``pairs`` whose sketches don't rule out the similarity."""
    side = lambda name: classes.select(F.col("doc").alias(name), F.col("registers").alias(f"of_{name}"))
    close = estimated_jaccard(F.col("of_a"), F.col("of_b")) >= percent / 100 - SLACK
    return pairs.join(side("a"), "a").join(side("b"), "b").where(close).select("a", "b")


def sets_of(wanted: DataFrame, docs: DataFrame, key: str, text: str, size: int) -> DataFrame:
    """``doc, shingles`` of the documents in ``wanted`` (``doc``), written for reuse."""
    wanted = written(wanted.select(F.col("doc").alias(key)).distinct(), "compared")
    few = wanted.count() <= BROADCAST_KEYS
    texts = docs.select(key, text).join(F.broadcast(wanted) if few else wanted, key, "left_semi")
    return written(shingle_sets(texts, key, text, size), "shingles").dropDuplicates(["doc"])


def confirmed(pairs: DataFrame, docs: DataFrame, key: str, text: str, size: int, percent: int) -> DataFrame:
    """Those of ``pairs`` whose full shingle sets are similar enough."""
    sets = sets_of(pairs.select(F.explode(F.array("a", "b")).alias("doc")), docs, key, text, size)
    side = lambda name: sets.select(F.col("doc").alias(name), F.col("shingles").alias(f"of_{name}"))
    common = F.size(F.array_intersect("of_a", "of_b"))
    union = F.size("of_a") + F.size("of_b") - common
    return pairs.join(side("a"), "a").join(side("b"), "b").where(100 * common >= percent * union).select("a", "b")


def _tile(table: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The places of a tile's rows and columns, and a number for each document's component."""
    block, component = table.column("block").to_numpy(), table.column("component").combine_chunks().dictionary_encode()
    rows, columns = (np.flatnonzero(block == table.column(name)[0].as_py()) for name in ("one", "other"))
    return rows, columns, component.indices.to_numpy()


def _links(table: pa.Table, group: np.ndarray) -> pa.Table:
    """``a, b``: each document that was linked in a tile, with one document for all it is linked to."""
    names, moved = table.column("doc"), np.flatnonzero(group != np.arange(len(group)))
    return pa.table({"a": names.take(pa.array(group[moved])), "b": names.take(pa.array(moved))})


def maybe_linked(table: pa.Table, percent: int) -> pa.Table:
    """Links between documents of different components whose sketches don't rule out the similarity."""
    rows, columns, component = _tile(table)
    marks, group = matrix(table.column("marks")).astype(np.int8), np.arange(table.num_rows)
    # Unequal registers leave the same mark once in 256 times, which only makes an estimate higher.
    least = REGISTERS * (percent / 100 - SLACK)
    for start in range(0, len(rows), 64):
        part = rows[start : start + 64]
        apart = component[part][:, None] != component[columns]
        if apart.any():
            equal = (marks[part][:, None, :] == marks[columns]).sum(axis=2)
            join_linked(group, part, columns, apart & (equal >= least))
    return _links(table, group)


def surely_linked(table: pa.Table, percent: int) -> pa.Table:
    """Links between documents of different components whose full sets are similar enough."""
    rows, columns, component = _tile(table)
    shingles = table.column("shingles").combine_chunks()
    sizes, group = np.diff(shingles.offsets.to_numpy()), np.arange(table.num_rows)
    owner, (_, ids, found) = np.repeat(group, sizes), np.unique(shingles.flatten().to_numpy(), return_inverse=True, return_counts=True)
    # Only shingles that several sets hold can be common; they are counted some thousand at a time.
    several = found[ids] > 1
    owner, ids = owner[several], (np.cumsum(found > 1) - 1)[ids[several]]
    order = np.argsort(ids, kind="stable")
    owner, ids = owner[order], ids[order]
    common = np.zeros((len(rows), len(columns)), np.float32)
    for low in range(0, int(ids[-1]) + 1 if len(ids) else 0, 4096):
        part = slice(*np.searchsorted(ids, (low, low + 4096)))
        holds = np.zeros((table.num_rows, 4096), np.float32)
        holds[owner[part], ids[part] - low] = 1
        common += holds[rows] @ holds[columns].T
    union = sizes[rows][:, None] + sizes[columns] - common
    linked = (100 * common.astype(float) >= percent * union.astype(float)) & (component[rows][:, None] != component[columns])
    join_linked(group, rows, columns, linked)
    return _links(table, group)


def remaining_links(buckets: DataFrame, placed: DataFrame, docs: DataFrame, key: str, text: str, size: int, percent: int) -> DataFrame:
    """``a, b``: links that join all components of ``placed`` with linked members in a common bucket."""
    kind = placed.schema["doc"].dataType.simpleString()
    marks = F.transform("registers", lambda r: (r.bitwiseAND(255) - 128).cast("byte")).alias("marks")
    members = buckets.select("band", "doc").join(placed.select("doc", "component", marks), "doc")
    mixed = members.groupBy("band").agg(F.min("component").alias("low"), F.max("component").alias("high")).where(F.col("low") < F.col("high"))
    entries = written(join_groups(members, mixed.select("band"), "band", "doc"), "mixed-buckets")
    near = tiles(entries, "band", "doc", BLOCK).groupBy("band", "one", "other")
    near = written(near.applyInArrow(lambda table: maybe_linked(table, percent), f"a {kind}, b {kind}"), "maybe-linked")
    # Documents that may be linked gather in groups; each one's set is sent to one group.
    gathered = components(near.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct())
    gathered = gathered.select("doc", F.col("component").alias("gathered"))
    gathered = written(gathered.union(gathered.select("gathered", "gathered").distinct()).distinct(), "gathered")
    rows = gathered.join(placed.select("doc", "component", "n"), "doc")
    dealt = tiles(rows, "gathered", "doc", BLOCK, 1 + F.col("n") / USUAL_SET).join(sets_of(gathered, docs, key, text, size), "doc")
    sure = dealt.groupBy("gathered", "one", "other").applyInArrow(lambda table: surely_linked(table, percent), f"a {kind}, b {kind}")
    return written(sure, "links")


def components(links: DataFrame) -> DataFrame:
    """``doc, component``: the smallest document reachable from each linked document.

    Alternates two steps (Kiveris et al., 2014): every node ties its larger
    neighbours to the smallest, then itself and its smaller ones.  That ends with one
    star per component after a few rounds, long chains included.
    """

    def tied(edges: DataFrame, larger: bool) -> DataFrame:
        ways = edges.select(F.col("b").alias("u"), F.col("a").alias("v"))
        if larger:
            ways = ways.union(edges.select("a", "b"))
        lowest = ways.groupBy("u").agg(F.least("u", F.min("v")).alias("low"))
        met = join_groups(ways, lowest, "u", "v")
        if larger:
            out = met.where(F.col("v") > F.col("u")).select(F.col("low").alias("a"), F.col("v").alias("b"))
        else:
            out = met.select(F.col("low").alias("a"), F.explode(F.array("u", "v")).alias("b"))
        return out.where(F.col("a") != F.col("b")).distinct()

    state = None
    while True:
        links = tied(tied(links, True), False).checkpoint()
        now = links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if now == state:
            return links.select(F.col("b").alias("doc"), F.col("a").alias("component"))
        state = now


def joined(placed: DataFrame, links: DataFrame) -> DataFrame:
    """``placed`` after ``links`` between documents have joined their components."""
    side = lambda name: placed.select(F.col("doc").alias(name), F.col("component").alias(f"of_{name}"))
    ties = links.join(side("a"), "a").join(side("b"), "b")
    groups = components(ties.select(F.least("of_a", "of_b").alias("a"), F.greatest("of_a", "of_b").alias("b")).distinct())
    renamed = written(groups.select(F.col("doc").alias("component"), F.col("component").alias("smaller")), "renamed")
    moved = placed.join(renamed, "component", "left").withColumn("component", F.coalesce("smaller", "component"))
    return moved.select(placed.columns)


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", size: int = 5, percent: int = 80) -> DataFrame:
    """Groups of near-duplicates: ``key, n_shingles, component_id, kept``.

    Documents are linked if the Jaccard similarity of their sets of
    ``size``-word shingles is at least ``percent`` per cent.  ``component_id``
    is the smallest key reachable over links, and that document is ``kept``.

    A null text and one without words have no shingles and are linked with
    nothing.  Repeated rows of a key get the same answer, once for each row.
    A row with a null key can't stand for a group: its component is null and
    it is kept.  An empty table gives an empty one.  Other columns are left out.
    """
    sketched = written(sketches(docs, key, text, size), "sketches")
    shared = sketched.where((F.col("n") > 0) & F.col("doc").isNotNull())
    classes = written(
        shared.groupBy("same").agg(F.min("doc").alias("doc"), *[F.any_value(c).alias(c) for c in ("registers", "n")], F.count("*").alias("copies")), "classes"
    )
    buckets = written(shared_buckets(classes), "buckets")
    placed = classes.withColumn("component", F.col("doc"))
    pairs = written(likely(candidate_pairs(buckets), classes, percent), "pairs")
    links = written(confirmed(pairs, docs, key, text, size, percent), "links")
    placed = written(joined(placed, links), "components")
    links = remaining_links(buckets, placed, docs, key, text, size, percent)
    if not links.isEmpty():
        placed = written(joined(placed, links), "components")
    # Exact copies look up their class; documents of their own are their own component.
    many = placed.where((F.col("copies") > 1) | (F.col("component") != F.col("doc"))).select("same", "component")
    moved = join_groups(shared.select("same", "doc"), many, "same", "doc").select("doc", "component").distinct()
    component = F.coalesce("component", "doc")
    return sketched.join(moved, "doc", "left").select(
        F.col("doc").alias(key),
        F.col("n").alias("n_shingles"),
        component.alias("component_id"),
        F.coalesce(F.col("doc") == component, F.lit(True)).alias("kept"),
    )


def document_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents, by two-word shingles."""
    return near_duplicates(read_table(spark, tables_dir, "documents"), size=2)

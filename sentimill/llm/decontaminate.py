"""Benchmark decontamination with one Aho-Corasick automaton.

Benchmark items are cut into windows of ten consecutive words; an item with
fewer words is one window.  One automaton over all windows scans every text
once, so the cost of a text doesn't depend on the number of windows.

Texts and items are normalised alike: A-Z in lower case, words separated by
one space.  Matches are mapped back to places in the original text.

The windows are sent to every task, so their size is checked: a benchmark of
more than ``PATTERN_CHARS`` characters of windows is dealt into several
automata, which scan the texts one after the other with the same result.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sentimill.llm.tables import written
from sentimill.session import ship_package
from sentimill.sources.tables import read_table

WINDOW = 10
PATTERN_CHARS = 4 << 20
WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
# Bytes of letters, digits and everything beyond ASCII stay (A-Z in lower case); all others separate words.
_BYTES = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in range(256)).lower()

PASSAGES = "array<struct<start:int,end:int>>"
SCANNED = f"n_words long, words array<struct<start:int,end:int>>, passages {PASSAGES}, items array<string>"


def normalised(text: str) -> str:
    """The words of a text, each with one space on either side.

    One character stands for one byte of UTF-8, which keeps strings compact.
    """
    words = text.encode("utf-8", "surrogatepass").translate(_BYTES).split()
    return (b" " + b" ".join(words) + b" ").decode("latin-1") if words else ""


def windows(benchmark: DataFrame, item: str = "item_id", text: str = "text", size: int = WINDOW) -> DataFrame:
    """``pattern, items``: each distinct window with the ids of the items that hold it."""

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for name, content in zip(batch["item"], batch["text"]):
                # Other white space in a normalised text is part of a letter's bytes.
                flat = normalised(content)
                words = flat.strip(" ").split(" ") if flat else []
                starts = range(max(1, len(words) - size + 1)) if words else ()
                rows += [(f" {' '.join(words[at : at + size])} ", name) for at in starts]
            yield pd.DataFrame(rows, columns=["pattern", "item"])

    items = benchmark.select(F.col(item).cast("string").alias("item"), F.col(text).alias("text")).dropna()
    return items.mapInPandas(cut, "pattern string, item string").groupBy("pattern").agg(F.collect_set("item").alias("items"))


def _merged(mask: np.ndarray) -> list[tuple[int, int]]:
    """Runs of true values as (start, end)."""
    edges = np.flatnonzero(np.diff(np.concatenate(([0], mask.view(np.int8), [0]))))
    return list(zip(edges[::2].tolist(), edges[1::2].tolist()))


def _scan_texts(patterns: list[tuple[str, list[str]]]):
    """A function for ``mapInPandas`` that adds the matches of ``patterns`` to those found before."""

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        automaton = ahocorasick.Automaton()
        for pattern, items in patterns.value:
            automaton.add_word(pattern, (len(pattern), items))
        automaton.make_automaton()
        for batch in batches:
            out = []
            for text, before, known in zip(batch["text"], batch["words"], batch["items"]):
                flat = normalised(text)
                found = list(automaton.iter(flat)) if len(automaton) and flat else []
                if not found and not len(before):
                    out.append((max(0, flat.count(" ") - 1), [], [], []))
                    continue
                spaces = np.flatnonzero(np.frombuffer(flat.encode("latin-1"), np.uint8) == 32)
                mask = np.zeros(len(spaces) - 1, bool)
                ends = np.array([end for end, _ in found], int)
                starts = ends + 1 - np.array([length for _, (length, _) in found], int)
                for first, last in zip(np.searchsorted(spaces, starts), np.searchsorted(spaces, ends)):
                    mask[first:last] = True
                for r in before:
                    mask[r["start"] : r["end"]] = True
                runs = _merged(mask)
                places = [m.span() for m in WORD.finditer(text)]
                passages = [(places[a][0], places[b - 1][1]) for a, b in runs]
                out.append((len(mask), runs, passages, sorted({i for _, (_, items) in found for i in items} | set(known))))
            found = pd.DataFrame(out, columns=["n_words", "words", "passages", "items"])
            for name in ("words", "passages"):
                found[name] = [[{"start": a, "end": b} for a, b in runs] for runs in found[name]]
            yield pd.concat([batch.drop(columns=list(found.columns), errors="ignore").reset_index(drop=True), found], axis=1)

    return scan


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    pattern_chars: int = PATTERN_CHARS,
) -> DataFrame:
    """Benchmark windows in every text: ``key``, ``n_words``, ``n_hit``, ``passages``, ``items``.

    ``n_hit`` counts the words inside any occurrence of a window, ``passages``
    gives their places in the text (code points, end exclusive) and ``items``
    the ids of the items with occurring windows, sorted as strings.

    A null text has no words.  Null and wordless benchmark items match
    nothing, nor does an empty benchmark.  Every input row gives one output
    row, repeated rows and rows with a null key included.  Other columns of
    ``docs`` are left out.
    """
    spark = docs.sparkSession
    ship_package(spark)
    patterns = written(windows(benchmark), "windows")
    chars = patterns.agg(F.sum(F.length("pattern"))).first()[0] or 0
    parts = max(1, math.ceil(chars / pattern_chars))
    rows = docs.select(
        F.col(key).alias("key"),
        F.coalesce(F.col(text), F.lit("")).alias("text"),
        F.lit(0).cast("long").alias("n_words"),
        *(F.array().cast(kind).alias(name) for name, kind in (("words", PASSAGES), ("passages", PASSAGES), ("items", "array<string>"))),
    )
    kind = docs.schema[key].dataType.simpleString()
    for part in range(parts):
        chosen = patterns.where(F.pmod(F.xxhash64("pattern"), F.lit(parts)) == part)
        sent = spark.sparkContext.broadcast([(r["pattern"], r["items"]) for r in chosen.collect()])
        rows = rows.mapInPandas(_scan_texts(sent), f"key {kind}, text string, {SCANNED}")
        if part < parts - 1:
            rows = written(rows, "scanned")
    n_hit = F.aggregate("words", F.lit(0).cast("long"), lambda n, r: n + r["end"] - r["start"])
    return rows.select(F.col("key").alias(key), "n_words", n_hit.alias("n_hit"), "passages", "items")


def contaminated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark overlap of every document: word counts and a digest of the matching items."""
    found = find_contamination(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
        "passages",
    )

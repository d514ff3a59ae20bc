"""Packing of tokenised texts into training sequences.

Each sequence has three limits at once: tokens, segments (pieces of examples)
and loss-bearing tokens -- for instruction data, those of the response.  It is
filled by the dot-product heuristic for vector bin packing: of the pieces that
fit, take the one whose demands best match what the sequence has left.  When
none fits, a piece is cut to fill the rest.

Every task packs its own rows as they stream in, from a pool of bounded size.
Nothing is shuffled, and a lost task is packed again by itself.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sentimill.llm.byte_bpe import RANKS_FILE, ByteLevelBPE
from sentimill.session import ship_package
from sentimill.sources.tables import read_table

END = 0


@dataclass(frozen=True)
class Limits:
    """What one sequence may hold."""

    tokens: int = 1024
    segments: int = 256
    loss_tokens: int = 1024


class Piece:
    """A run of one example's ids; the first ``quiet`` of them bear no loss."""

    __slots__ = ("key", "start", "ids", "quiet", "total")

    def __init__(self, key, start: int, ids: np.ndarray, quiet: int, total: int):
        self.key, self.start, self.ids, self.quiet, self.total = key, start, ids, max(0, min(quiet, len(ids))), total

    def cut(self, at: int) -> tuple[Piece, Piece]:
        """The first ``at`` ids and the rest."""
        return (
            Piece(self.key, self.start, self.ids[:at], self.quiet, self.total),
            Piece(self.key, self.start + at, self.ids[at:], self.quiet - at, self.total),
        )


def fill(pool: list[Piece], limits: Limits, least: int) -> Iterator[list[Piece]]:
    """Take full sequences from ``pool`` until at most ``least`` tokens are left in it.

    With ``least`` 0 the pool is emptied; its last tokens go to sequences as
    long as powers of two, which need no padding.
    """
    most = np.array([limits.tokens, limits.segments, limits.loss_tokens], float)
    demands = np.array([[len(p.ids), 1, len(p.ids) - p.quiet] for p in pool], float).reshape(-1, 3)
    waiting = np.ones(len(pool), bool)
    left = int(demands[:, 0].sum())
    while left > least:
        room = most.copy()
        room[0] = limits.tokens if left >= limits.tokens else 1 << (left.bit_length() - 1)
        sequence: list[Piece] = []
        while room[0] > 0 and room[1] > 0 and left:
            fits = np.flatnonzero(waiting & (demands <= room).all(axis=1))
            if len(fits):
                chosen = fits[np.argmax((demands[fits] / most) @ (room / most))]
                piece, waiting[chosen] = pool[chosen], False
            else:
                # Cut the piece with the most tokens before its loss begins, as far as both limits allow.
                open_ = np.flatnonzero(waiting)
                chosen = open_[np.argmax(demands[open_, 0] - demands[open_, 2])]
                size = min(int(room[0]), pool[chosen].quiet + int(room[2]), len(pool[chosen].ids))
                if size < 1:
                    break
                piece, pool[chosen] = pool[chosen].cut(size)
                demands[chosen] = [len(pool[chosen].ids), 1, len(pool[chosen].ids) - pool[chosen].quiet]
                waiting[chosen] = len(pool[chosen].ids) > 0
            sequence.append(piece)
            room -= [len(piece.ids), 1, len(piece.ids) - piece.quiet]
            left -= len(piece.ids)
        yield sequence
    pool[:] = [p for p, w in zip(pool, waiting) if w]


def pack_texts(
    docs: DataFrame,
    ranks_path: str,
    key: str = "doc_id",
    text: str = "text",
    prompt: str | None = None,
    limits: Limits = Limits(),
    pool_size: int = 1024,
) -> DataFrame:
    """Pack every text, ended by id 0, into sequences within ``limits``.

    One row per piece: ``key``, ``start`` (ids of the example before it),
    ``length``, ``loss_tokens``, ``total`` (ids of the example), ``ids``
    (little-endian unsigned 32-bit), ``sequence_id`` and ``offset`` in the
    sequence.  With ``prompt``, that column's text comes first and bears no
    loss.  ``ranks_path`` and the ``.json`` beside it are read by each task, so they must
    exist on every machine.  The strings of special tokens in a text get their ids.

    A null text or prompt counts as empty: such a row still has its final id.
    Every input row is packed once, repeated rows and rows with a null key
    included; an empty table gives an empty one.  Other columns are left out.
    """
    ship_package(docs.sparkSession)

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoding = ByteLevelBPE(ranks_path, special=True)
        sequence_id = TaskContext.get().partitionId() << 32
        pool: list[Piece] = []

        def rows(sequences: Iterator[list[Piece]]) -> pd.DataFrame:
            nonlocal sequence_id
            out = []
            for sequence in sequences:
                offset = 0
                for p in sequence:
                    out.append((p.key, p.start, len(p.ids), len(p.ids) - p.quiet, p.total, p.ids.tobytes(), sequence_id, offset))
                    offset += len(p.ids)
                sequence_id += 1
            return pd.DataFrame(out, columns=["key", "start", "length", "loss_tokens", "total", "ids", "sequence_id", "offset"])

        for batch in batches:
            for name, before, content in zip(batch["key"], batch["prompt"], batch["text"]):
                quiet = encoding.encode(before) if before else []
                ids = np.array([*quiet, *encoding.encode(content), END], "<u4")
                for start in range(0, len(ids), limits.tokens):
                    pool.append(Piece(name, start, ids[start : start + limits.tokens], len(quiet) - start, len(ids)))
                if len(pool) >= pool_size:
                    yield rows(fill(pool, limits, pool_size * limits.tokens // 16))
        yield rows(fill(pool, limits, 0))

    texts = docs.select(
        F.col(key).alias("key"),
        F.coalesce(F.col(prompt) if prompt else F.lit(""), F.lit("")).alias("prompt"),
        F.coalesce(F.col(text), F.lit("")).alias("text"),
    )
    kind = docs.schema[key].dataType.simpleString()
    columns = "start long, length long, loss_tokens long, total long, ids binary, sequence_id long, offset long"
    return texts.mapInPandas(pack, f"key {kind}, {columns}").withColumnRenamed("key", key)


def packed_pieces(packed: DataFrame) -> DataFrame:
    """Where each piece of a document lies, with a checksum in place of its ids."""
    return packed.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), F.col("total").alias("doc_tokens"), "sequence_id", "offset"
    )


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents packed into sequences of 1,024 tokens."""
    return packed_pieces(pack_texts(read_table(spark, tables_dir, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], RANKS_FILE)))

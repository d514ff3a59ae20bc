"""Alignment of two tokenizers' tokens over the same text.

A byte-level BPE (A) and a SentencePiece model (B) cut the same bytes into
different tokens.  Where a token of each ends at the same byte, the two are
linked and the text is cut: the tokens between two cuts form a group that
holds the same bytes on both sides.

The ends are found by merging the two sorted lists of token ends, for all texts
of a batch in lockstep: one vector holds a pointer into A's tokens and one into
B's for each text, and each step moves all of them.  Texts that are through are
taken out.  Long texts enter as several stretches, so that none holds up the rest.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sentimill.llm.byte_bpe import RANKS_FILE, ByteLevelBPE
from sentimill.llm.tables import written
from sentimill.session import ship_package
from sentimill.sources.tables import read_table

PIECE_MODEL = "piece_bpe_32k.model"
# Texts of so many characters, or a single longer one, are merged at once, in stretches of so many bytes.
BATCH_CHARS, STRETCH = 500_000, 1024


class PieceBPE:
    """The SentencePiece model in ``folder``; it puts a space before each text."""

    def __init__(self, folder: str):
        self._model = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, PIECE_MODEL))
        ids = range(self._model.get_piece_size())
        self.token_bytes = [
            bytes([int(self._model.id_to_piece(i)[1:-1], 16)]) if self._model.is_byte(i) else self._model.id_to_piece(i).replace("▁", " ").encode("utf-8")
            for i in ids
        ]

    def encode_all(self, texts: list[str]) -> list[list[int]]:
        """The ids of each text."""
        return self._model.encode(texts, num_threads=1)


class Vocabulary:
    """What merging needs to know of a tokenizer's tokens: their bytes' number and their ids in writing."""

    def __init__(self, token_bytes: list[bytes], last: str):
        self.token_bytes = token_bytes
        self.sizes = np.array([len(token) for token in token_bytes])
        # Each id with a comma, then each with the mark that ends its side of a group.
        self.written = np.array([f"{i}{mark}" for mark in (",", last) for i in range(len(token_bytes))], "S")


def common_ends(a_ends: np.ndarray, b_ends: np.ndarray, text_ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The places in ``a_ends`` and in ``b_ends`` of the values that stand in both.

    All are ascending byte offsets in the joined texts; each text ends at one of
    ``text_ends``, which both other lists hold too.
    """
    sizes = np.diff(text_ends, prepend=0)
    stretches = -(-sizes // STRETCH)
    first = np.repeat(np.cumsum(stretches) - stretches, stretches)
    low = np.repeat(text_ends - sizes, stretches) + (np.arange(stretches.sum()) - first) * STRETCH
    high = np.minimum(low + STRETCH, np.repeat(text_ends, stretches))
    a, a_stop = np.searchsorted(a_ends, low, "right"), np.searchsorted(a_ends, high, "right")
    b, b_stop = np.searchsorted(b_ends, low, "right"), np.searchsorted(b_ends, high, "right")
    a_cuts, b_cuts = np.zeros(len(a_ends), bool), np.zeros(len(b_ends), bool)
    while True:
        going = (a < a_stop) & (b < b_stop)
        if not going.all():
            a, a_stop, b, b_stop = a[going], a_stop[going], b[going], b_stop[going]
        if not len(a):
            return np.flatnonzero(a_cuts), np.flatnonzero(b_cuts)
        a_end, b_end = a_ends[a], b_ends[b]
        met = a_end == b_end
        a_cuts[a[met]] = True
        b_cuts[b[met]] = True
        a += a_end <= b_end
        b += b_end <= a_end


def _joined_ids(ids: list[list[int]]) -> tuple[np.ndarray, np.ndarray]:
    """All ids in one array, and where each text's begin, with the end."""
    starts = np.concatenate(([0], np.cumsum([len(i) for i in ids], dtype=np.int64)))
    return np.fromiter(chain.from_iterable(ids), np.int64, starts[-1]), starts


def _align(texts: list[str | None], a_bpe: ByteLevelBPE, b_bpe: PieceBPE, a_words: Vocabulary, b_words: Vocabulary) -> dict[str, pa.Array]:
    """The output columns but the key, for some texts."""
    a_lists = [a_bpe.encode(" " + text) if text else [] for text in texts]
    b_lists = b_bpe.encode_all([text or "" for text in texts])
    for k, text in enumerate(texts):
        if text:
            spaced = b" " + text.encode("utf-8")
            same = all(b"".join(map(words.token_bytes.__getitem__, ids[k])) == spaced for words, ids in ((a_words, a_lists), (b_words, b_lists)))
            if same:
                continue
        a_lists[k] = b_lists[k] = []
    (a_ids, a_starts), (b_ids, b_starts) = _joined_ids(a_lists), _joined_ids(b_lists)
    a_ends, b_ends = np.cumsum(a_words.sizes[a_ids]), np.cumsum(b_words.sizes[b_ids])
    text_ends = np.concatenate(([0], a_ends))[a_starts[1:]]
    a_last, b_last = common_ends(a_ends, b_ends, text_ends)

    # Write the ids group by group: A's tokens of a group come after B's of all earlier groups, B's after A's of their own.
    a_marks, b_marks = np.zeros(len(a_ids), np.int64), np.zeros(len(b_ids), np.int64)
    a_marks[a_last], b_marks[b_last] = 1, 1
    a_group, b_group = np.cumsum(a_marks) - a_marks, np.cumsum(b_marks) - b_marks
    line = np.zeros(len(a_ids) + len(b_ids), np.promote_types(a_words.written.dtype, b_words.written.dtype))
    line[np.arange(len(a_ids)) + np.concatenate(([0], b_last + 1))[a_group]] = a_words.written[a_ids + a_marks * len(a_words.sizes)]
    line[np.arange(len(b_ids)) + (a_last + 1)[b_group]] = b_words.written[b_ids + b_marks * len(b_words.sizes)]
    starts = a_starts + b_starts
    groups = [line[start:end].tobytes().replace(b"\0", b"")[:-1] for start, end in zip(starts, starts[1:])]
    links = pa.array((a_ids[a_last] << 32) | b_ids[b_last])
    return {
        "n_a": pa.array(np.diff(a_starts)),
        "n_b": pa.array(np.diff(b_starts)),
        "groups": pa.array(groups, pa.binary()).cast(pa.string()),
        "links": pa.ListArray.from_arrays(pa.array(np.searchsorted(a_last, a_starts).astype(np.int32)), links),
    }


def align_tokens(docs: DataFrame, folder: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Both tokenizers' tokens of each text and how they match: ``key, n_a, n_b, groups, links``.

    ``groups`` lists the ids between cuts, such as ``a1,a2|b1;a3|b2,b3``.
    ``links`` has an entry for each pair of tokens that end together, in order:
    A's id times 2^32 plus B's.  ``folder`` holds the tokenizers' files and is read
    by each task, so it must exist on every machine.

    Null and empty texts have no tokens, nor have texts that B's normalisation
    changes, such as those with a U+2581: both counts are 0, ``groups`` is
    empty and so is ``links``.  Each input row gives one row, repeated rows and
    those with a null key included.  An empty table gives an empty one.  Other
    columns are left out.
    """
    ship_package(docs.sparkSession)

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        a_bpe, b_bpe = ByteLevelBPE(os.path.join(folder, RANKS_FILE)), PieceBPE(folder)
        a_words, b_words = Vocabulary(a_bpe.token_bytes, "|"), Vocabulary(b_bpe.token_bytes, ";")
        for batch in batches:
            texts = batch.column(1).to_pylist()
            total = np.cumsum([len(text or "") for text in texts])
            start = 0
            while start < len(texts):
                done = total[start - 1] if start else 0
                end = max(start + 1, int(np.searchsorted(total, done + BATCH_CHARS, "right")))
                columns = _align(texts[start:end], a_bpe, b_bpe, a_words, b_words)
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(start, end - start), *columns.values()], ["key", *columns])
                start = end

    kind = docs.schema[key].dataType.simpleString()
    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    return rows.mapInArrow(work, f"key {kind}, n_a long, n_b long, groups string, links array<long>").withColumnRenamed("key", key)


def link_counts(aligned: DataFrame) -> DataFrame:
    """``link, n, best``: how often each pair of ids is linked, and whether no A id is linked to its B id more often.

    Linked tokens end together, so one's bytes end with the other's.  A token has no more
    ends than bytes, so there are fewer pairs than bytes in both vocabularies (under a
    million here), however large the corpus is.
    """
    counts = written(aligned.select(F.explode("links").alias("link")).groupBy("link").agg(F.count("*").alias("n")), "link-counts")
    b_id = F.col("link").bitwiseAND(F.lit(2**32 - 1)).alias("b_id")
    most = counts.groupBy(b_id).agg(F.max("n").alias("most"))
    return counts.select("*", b_id).join(most, "b_id").select("link", "n", (F.col("n") == F.col("most")).alias("best"))


def alignment_summary(aligned: DataFrame, key: str = "doc_id") -> DataFrame:
    """Per text, how well its links agree with those of the whole corpus.

    ``n_best`` counts the links whose pair is the most frequent one of its B id, ties
    included; ``count_sum`` adds up the pairs' corpus-wide counts over all links.
    ``groups_sha256`` is the checksum of ``groups``, empty for texts without tokens.
    """
    rows = written(
        aligned.select(
            F.monotonically_increasing_id().alias("row"),
            key,
            "n_a",
            "n_b",
            F.size("links").cast("long").alias("n_groups"),
            F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256)).alias("groups_sha256"),
            "links",
        ),
        "aligned",
    )
    each = [column for column in rows.columns if column != "links"]
    linked = rows.select(*each, F.explode_outer("links").alias("link")).join(F.broadcast(link_counts(rows)), "link", "left")
    return (
        linked.groupBy(*each)
        .agg(F.count_if("best").alias("n_best"), F.coalesce(F.sum("n"), F.lit(0)).alias("count_sum"))
        .select(key, "n_a", "n_b", "n_groups", F.col("n_groups").alias("n_links"), "n_best", "count_sum", "groups_sha256")
    )


def document_alignment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the tokens of two tokenizers match in all documents."""
    return alignment_summary(align_tokens(read_table(spark, tables_dir, "documents"), os.environ["TOKENIZER_DIR"]))

"""Packed sequences hold every token once and keep all limits."""

import os
from collections import defaultdict

import numpy as np
from corpus_rows import odd_documents
from tokenizers import Tokenizer

from sentimill.llm.packing import RANKS_FILE, Limits, pack_texts

FOLDER = os.environ["TOKENIZER_DIR"]


def sequences(packed):
    found = defaultdict(list)
    for row in packed:
        found[row["sequence_id"]].append(row)
    return [sorted(rows, key=lambda r: r["offset"]) for rows in found.values()]


def test_round_trip_and_little_padding(spark):
    docs = odd_documents(spark, ["a b c", "It's  <|endoftext|> über\n\n x", " " * 2_000_000 + "x"]).repartition(2)
    tokenizer = Tokenizer.from_file(os.path.join(FOLDER, "byte_bpe_50k.json"))
    packed = pack_texts(docs, os.path.join(FOLDER, RANKS_FILE)).collect()
    pieces = defaultdict(list)
    for row in packed:
        pieces[row["doc_id"]].append((row["start"], np.frombuffer(row["ids"], "<u4").tolist()))
    repeated = docs.groupBy("doc_id", "text").count().collect()
    for doc, text, count in repeated:
        want = tokenizer.encode(text or "", add_special_tokens=False).ids + [0]
        assert sorted((s + k, i) for s, ids in pieces[doc] for k, i in enumerate(ids)) == sorted(list(enumerate(want)) * count)
    for rows in sequences(packed):
        total = 0
        for row in rows:
            assert row["offset"] == total and row["length"] > 0
            total += row["length"]
        assert total == 1024 or total & (total - 1) == 0
    assert pack_texts(docs.limit(0), os.path.join(FOLDER, RANKS_FILE)).count() == 0


def test_all_limits_hold_for_instruction_data(spark):
    # Made-up instructions: the prompt bears no loss.
    rows = [(i, "please add these numbers " * (i % 9), "the sum is large " * (i % 5)) for i in range(300)]
    docs = spark.createDataFrame(rows, "doc_id int, prompt string, text string").coalesce(1)
    limits = Limits(tokens=256, segments=6, loss_tokens=64)
    packed = pack_texts(docs, os.path.join(FOLDER, RANKS_FILE), prompt="prompt", limits=limits, pool_size=64).collect()
    for found in sequences(packed):
        assert sum(r["length"] for r in found) <= 256 and len(found) <= 6 and sum(r["loss_tokens"] for r in found) <= 64
    by_doc = defaultdict(int)
    for row in packed:
        by_doc[row["doc_id"]] += row["length"]
    assert all(by_doc[row["doc_id"]] == row["total"] for row in packed) and len(by_doc) == 300

"""Benchmark windows against a direct comparison of word lists."""

import random
import re

from corpus_rows import odd_documents, sentence

from sentimill.llm.decontaminate import find_contamination


def words(text):
    lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)


def test_hits_equal_direct_comparison_for_one_and_many_automata(spark):
    rng = random.Random(3)
    items = [(i, sentence(rng, n)) for i, n in enumerate([3, 9, 10, 11, 25, 40])] + [(6, None), (7, "?!"), (8, "Éa Äb")]
    # Letters whose last byte is white space in Latin-1, and a no-break space.
    items += [(9, "voilà Å Š"), (10, "их Р Π " + sentence(rng, 12) + " à\u00a0b")]
    long = items[5][1]
    texts = [f"x {items[0][1].upper()}!! y", f"{long} {long}", long[:80], f"Éa, Äb {items[4][1]}", "éa äb", f"a{items[1][1]}", "so voilà Å Š!", items[10][1]]
    docs = odd_documents(spark, texts)
    benchmark = spark.createDataFrame(items, "item_id int, text string")
    windows = {}
    for item, text in items:
        w = words(text)
        for at in range(max(1, len(w) - 9) if w else 0):
            windows.setdefault(tuple(w[at : at + 10]), set()).add(str(item))
    rows = dict(docs.select("doc_id", "text").collect())
    found = find_contamination(docs, benchmark).collect()
    assert len(found) == docs.count() and any(r["n_hit"] for r in found)
    assert {"9", "10"} <= {item for r in found for item in r["items"]}
    for row in found:
        text = rows[row["doc_id"]]
        w, hit, held = words(text), set(), set()
        for size in {len(k) for k in windows}:
            for at in range(len(w) - size + 1):
                if (key := tuple(w[at : at + size])) in windows:
                    hit |= set(range(at, at + size))
                    held |= windows[key]
        assert (row["n_words"], row["n_hit"], row["items"]) == (len(w), len(hit), sorted(held))
        assert sum(len(words(text[p["start"] : p["end"]])) for p in row["passages"]) == len(hit)
    parts = find_contamination(docs, benchmark, pattern_chars=200).collect()
    assert sorted(map(str, parts)) == sorted(map(str, found))
    assert all(r["n_hit"] == 0 for r in find_contamination(docs, benchmark.limit(0)).collect())

"""Secrets and personal data against plain regular expressions in Python."""

import random
import re

from corpus_rows import odd_documents
from pyspark.sql import functions as F

from sentimill.llm import personal_data, secrets


def digits(value):
    return [int(c) for c in value if c in "0123456789"]


def luhn(value):
    d = digits(value)[::-1]
    return 14 <= len(d) <= 19 and sum(d[0::2]) + sum(sum(divmod(2 * x, 10)) for x in d[1::2]) > -1 and (
        sum(d[0::2]) + sum(sum(divmod(2 * x, 10)) for x in d[1::2])
    ) % 10 == 0


SECRETS = {
    "assign": (r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", lambda m: len(m[2]) >= 6),
    "access": ("AKIA[A-Z0-9]+", lambda m: len(m[0]) >= 20),
    "hex": ("[0-9a-f]+", lambda m: len(m[0]) >= 24),
}
PERSONAL = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
    "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m[0].split("."))),
    "card": (r"[0-9]([\x20-]?[0-9])+", lambda m: luhn(m[0])),
    "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 10 <= len(digits(m[0])) <= 15),
}


def expected(kinds, text):
    return {k: [m.span() for m in re.finditer(p, text or "") if keep(m)] for k, (p, keep) in kinds.items()}


def check(found, kinds, texts):
    for row in found.collect():
        if row["doc_id"] is not None:
            got = {k: [(s["start"], s["end"]) for s in row[k]] for k in kinds}
            assert got == expected(kinds, texts[row["doc_id"]]), texts[row["doc_id"]]


def test_secret_spans_equal_plain_search(spark):
    rng = random.Random(1)
    # Made-up fragments that run into each other in every way.
    parts = ["token", "secret", "API_KEY", "=", ": ", '"', "abc123", "AKIA", "ABCDEFGH12345678", "0a1b2c3d4e5f", " ", "é", "🙂"]
    texts = ["".join(rng.choices(parts, k=rng.randint(0, 30))) for _ in range(400)]
    docs = odd_documents(spark, texts)
    rows = dict(docs.select("doc_id", "text").collect())
    found = secrets.scan_secrets(docs)
    assert found.count() == docs.count()
    check(found, SECRETS, rows)


def test_weak_parts_need_their_complement(spark):
    opaque = "Zx9aQweRtY12uioPasDfGhJk3456lzXcV"  # made up
    near = f"user = bob_1 {opaque} at https://db.example.com/x"
    far = f"user = bob_1 {'pad ' * 100}{opaque}{' pad' * 100} https://db.example.com/x"
    rows = spark.createDataFrame([(1, near), (2, far), (3, opaque)], "doc_id int, text string")
    linked = {r["doc_id"]: [s["kind"] for s in r["linked"]] for r in secrets.scan_secrets(rows).collect()}
    assert linked == {1: ["identifier", "random", "endpoint"], 2: [], 3: []}


def test_no_part_completes_itself(spark):
    # Made-up texts: a plain link, and a password that would also pass as a random string.
    texts = [
        "See https://example.com/Article/2023/05/Some-Long-Title-Here-Now for more.",
        "password=Zx9aQweRtY12uioPasDfGhJk3456lzXcV https://db.example.com/x",
        "https://example.com/Article/2023/05/Some-Long-Title-Here-Now https://example.com/Other/2024/06/Another-Long-Title-Here",
    ]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    found = {r["doc_id"]: [s["kind"] for s in r["assign"] + r["linked"]] for r in secrets.scan_secrets(rows).collect()}
    assert found == {0: [], 1: ["assign"], 2: []}


def test_personal_spans_equal_plain_search(spark):
    rng = random.Random(2)
    texts = ["".join(rng.choices("a@@..1234567890  +-()_é🙂", k=rng.randint(0, 200))) for _ in range(400)]
    texts += ["a@b.com_x@y.z 1.2.3.45.6.7.8.9", "4539148803436467 " * 3, "9" * 5000]
    docs = odd_documents(spark, texts)
    rows = dict(docs.select("doc_id", "text").collect())
    found = personal_data.find_personal_data(docs)
    assert found.count() == docs.count()
    check(found, PERSONAL, rows)
    assert personal_data.find_personal_data(docs.limit(0)).count() == 0


def test_reliable_votes_decide_on_loose_candidates():
    agree = {"kind": "email", "size": 3, "regex": 1, "gazetteer": 1, "context": 1, "n": 900}
    refuse = {"kind": "identity", "size": 1, "regex": 0, "gazetteer": 0, "context": 0, "n": 900}
    model = personal_data.fit([agree, refuse, {**agree, "context": 0, "n": 300}])
    assert model.reliability["regex"][0] > model.reliability["context"][0] > 0.5
    assert model.weights["regex=1"] > 0 > model.weights["regex=0"]


def test_masking_covers_overlapping_spans_once(spark):
    rows = spark.createDataFrame([(1, "é mail a@b.com or +1 (415) 555-0199."), (2, "clean")], "doc_id int, text string")
    found = personal_data.find_personal_data(rows.select("doc_id", "text")).join(rows, "doc_id")
    spans = F.concat(*personal_data.BASE, "email")
    masked = dict(found.select("doc_id", personal_data.masked(F.col("text"), spans)).collect())
    assert masked == {1: "é mail <EMAIL> or <PHONE>.", 2: "clean"}

"""Secret scan that links the parts of one credential.

Certain secrets (an assigned password or token, an access key id, a long hex
string) are reported wherever they stand.  Weak parts -- an account name, a
bare random string, an endpoint -- are common in clean text, so each is
reported only if the parts that complete it stand close by in the same text:

* an identifier needs a secret,
* a random string needs an identifier or an endpoint,
* an endpoint needs a secret, and an identifier too.

No part completes itself: the path of a URL or an assigned value isn't also a random string.

Everything is a projection of the row: one pass over the text, no shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sentimill.llm.spans import described, with_near, with_spans
from sentimill.sources.tables import read_table

ASSIGN = r"""(?i:(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+))"""
ACCESS = "AKIA[A-Z0-9]+"
HEX = "(?<![0-9a-f])[0-9a-f]{24,}"
IDENTIFIER = r"""(?i:(?:client_?id|account(?:_?id)?|user_?name|user|login)["']?\x20*[:=]\x20*["']?[A-Za-z0-9@._-]{3,})"""
RANDOM = r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{32,}+={0,2}"
ENDPOINT = r"""(?<![A-Za-z0-9])(?:https?|jdbc:[a-z]++|postgres(?:ql)?|mysql|mongodb|redis|amqps?|s3|ftp)://[^\s"'<>]++"""

# A random string that is no part of the others: those are matched whole first and then left out.
ALONE = f"(?:{ENDPOINT}|{ASSIGN}|{IDENTIFIER}|{RANDOM})"

BASE = ("assign", "access", "hex")


def _mixed(value: Column) -> Column:
    return value.rlike(f"^{RANDOM}$") & value.rlike("[A-Z]") & value.rlike("[a-z]") & value.rlike("[0-9]")


def scan_secrets(docs: DataFrame, key: str = "doc_id", text: str = "text", reach: int = 200) -> DataFrame:
    """Spans of secrets in every text: ``key``, ``assign``, ``access``, ``hex``, ``linked``.

    Each is an array of ``start, end, rank, kind, value``; ``linked`` holds the
    weak parts (kinds ``identifier``, ``random``, ``endpoint``) whose
    complementary parts stand within ``reach`` characters.

    A null text counts as empty and has no spans.  Every input row gives one
    output row, repeated rows and rows with a null key included.  Other
    columns of ``docs`` are left out, so their names can't clash.
    """
    df = docs.select(F.col(key).alias("key"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    df = with_spans(df, "assign", "text", "assign", 0, ASSIGN, lambda v: F.length(F.regexp_extract(v, ASSIGN, 2)) >= 6)
    df = with_spans(df, "access", "text", "access", 1, ACCESS, lambda v: F.length(v) >= 20)
    df = with_spans(df, "hex", "text", "hex", 2, HEX, lambda v: F.length(v) >= 24)
    df = with_spans(df, "identifiers", "text", "identifier", 3, IDENTIFIER, lambda v: F.lit(True))
    df = with_spans(df, "randoms", "text", "random", 4, ALONE, _mixed)
    df = with_spans(df, "endpoints", "text", "endpoint", 5, ENDPOINT, lambda v: F.lit(True))
    col = F.col
    ids, secrets = F.concat(col("access"), col("identifiers")), F.concat(col("assign"), col("hex"), col("randoms"))
    df = with_near(df, "named", col("identifiers"), secrets, reach)
    df = with_near(df, "opaque", col("randoms"), F.concat(ids, col("endpoints")), reach)
    df = with_near(df, "reached", col("endpoints"), secrets, reach)
    df = with_near(df, "complete", col("reached"), ids, reach)
    df = df.withColumn("linked", F.concat("named", "opaque", "complete"))
    return df.select(col("key").alias(key), *BASE, "linked")


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets of every document: counts and a digest of the certain ones, and all spans."""
    found = scan_secrets(read_table(spark, tables_dir, "documents"))
    base = F.concat(*BASE)
    return found.select(
        "doc_id",
        *(F.size(kind).cast("long").alias(f"n_{kind}") for kind in BASE),
        F.sha2(described(base), 256).alias("base_sha256"),
        described(F.concat(base, F.col("linked"))).alias("spans"),
    )

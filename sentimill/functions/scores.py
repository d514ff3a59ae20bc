"""Star-score parsing and sentiment labels.

Scores arrive as raw text.  The parse is deliberately lenient in the way a
non-ANSI integer cast is: surrounding ASCII white space is ignored, an
optional sign and ASCII digits form the integer part, and an optional
fractional part is truncated away.  Anything else (``"abc"``, ``""``,
``"1e1"``, ``"NaN"``, full-width digits, ``"4 stars"``) and values outside
the signed 32-bit range give null.  The whole parse is a regular
expression plus ``try_cast``, so it stays inside whole-stage codegen and
never fails a job under ANSI mode.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ASCII white space as Java's default \s class defines it.
ASCII_WS = "[ \\t\\n\\x0B\\f\\r]"

# Group 1 is the signed integer part; \z anchors at the very end so that a
# trailing Unicode line separator is not silently accepted.
SCORE_PATTERN = f"^{ASCII_WS}*([+-]?[0-9]+)(\\.[0-9]*)?{ASCII_WS}*\\z"

POSITIVE_THRESHOLD = 3


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_score(raw: Column | str) -> Column:
    """Parse a raw score string into an int, or null when it is not a number.

    Integer input is passed through unchanged.
    """
    raw = _col(raw)
    digits = F.regexp_extract(raw.cast("string"), SCORE_PATTERN, 1)
    return F.when(digits == "", F.lit(None).cast("int")).otherwise(digits.try_cast("int"))


def sentiment_label(score: Column | str, threshold: int = POSITIVE_THRESHOLD) -> Column:
    """1 when ``score >= threshold``, otherwise 0; a null score gives 0."""
    score = _col(score)
    return F.when(score >= F.lit(threshold), F.lit(1)).otherwise(F.lit(0)).cast("int")

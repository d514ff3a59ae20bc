"""Tokenising, stop-word removal and n-grams as JVM column expressions.

The semantics follow Spark ML's ``Tokenizer``, ``StopWordsRemover`` and
``NGram`` transformers, but are written as plain column expressions so they
compose with filters and projections, never fail on null text, and stay in
whole-stage codegen:

* ``tokenize`` lower-cases and cuts at *every single* ASCII white-space
  character.  Leading and inner empty tokens stay, trailing ones go;
  ``""`` gives ``[""]`` and blank-only text gives ``[]``.  Punctuation stays
  attached and a no-break space is not a separator.
* ``remove_stopwords`` keeps token order and drops tokens equal, ignoring
  case, to a stop word (the engine's default English list by default).
* ``ngrams`` joins each run of ``n`` adjacent tokens with one space.  It is
  built from ``zip_with`` over shifted slices rather than a lambda over
  positions: a positional lambda lets the optimiser inline the expression
  behind the array into the lambda, re-tokenising once per element.
"""

from __future__ import annotations

from functools import lru_cache

from pyspark.sql import Column
from pyspark.sql import functions as F

from sentimill.functions.scores import ASCII_WS


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


@lru_cache(maxsize=None)
def default_stopwords(language: str = "english") -> tuple[str, ...]:
    """The engine's built-in stop-word list (181 English words)."""
    from pyspark.ml.feature import StopWordsRemover

    return tuple(StopWordsRemover.loadDefaultStopWords(language))


def tokenize(text: Column | str) -> Column:
    """Lower-case and split at each ASCII white-space character.

    Null text is taken as the empty string.  All white space becomes spaces first: cutting
    at a plain space needs no regular expression, which would be compiled anew for each text.
    """
    text = _col(text)
    spaced = F.regexp_replace(F.lower(F.coalesce(text, F.lit(""))), "[\\t\\n\\x0B\\f\\r]", " ")
    blank = text.rlike(f"\\A{ASCII_WS}+\\z")
    return F.when(blank, F.array().cast("array<string>")).otherwise(F.split(F.rtrim(spaced), " ", -1))


def remove_stopwords(tokens: Column | str, stopwords: list[str] | tuple[str, ...] | None = None) -> Column:
    """Drop stop words (case-insensitive, whole tokens), keeping order and repeats."""
    words = [w.lower() for w in (stopwords if stopwords is not None else default_stopwords())]
    return F.filter(_col(tokens), lambda t: ~F.lower(t).isin(words))


def join_tokens(tokens: Column | str, sep: str = " ") -> Column:
    """Join tokens with a separator (stems are re-joined before hashing)."""
    return F.concat_ws(sep, _col(tokens))


def ngrams(tokens: Column | str, n: int = 2) -> Column:
    """Space-joined runs of ``n`` adjacent tokens; fewer than ``n`` tokens give ``[]``."""
    if n < 1:
        raise ValueError("n must be at least 1")
    tokens = _col(tokens)
    if n == 1:
        return tokens
    m = F.size(tokens) - F.lit(n - 1)
    grams = F.slice(tokens, 1, m)
    for shift in range(1, n):
        grams = F.zip_with(grams, F.slice(tokens, shift + 1, m), lambda a, b: F.concat(a, F.lit(" "), b))
    return F.when(F.size(tokens) < n, F.array().cast("array<string>")).otherwise(grams)

"""English (Porter2 / Snowball English) stemming.

Spark has no stemmer, so this module holds a small pure-Python
implementation of the published Porter2 algorithm (M. Porter, "The English
(Porter2) stemming algorithm", snowball.tartarus.org) and a vectorised
Arrow UDF around it.  Stemming is only ever called on whole tokens as they
come out of the tokenizer, so a token with attached punctuation
(``"tastes."``) is stemmed as a whole string and usually stays as it is.

The UDF stems each distinct token of an Arrow batch once and memoises stems per
Python worker: token frequencies follow a long tail, so after the first few batches
nearly every lookup is a dictionary hit and the per-token cost is tiny.  Spark partitions the work; no shuffle is
needed to stem a corpus.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

VOWELS = frozenset("aeiouy")
DOUBLES = ("bb", "dd", "ff", "gg", "mm", "nn", "pp", "rr", "tt")
LI_ENDINGS = frozenset("cdeghkmnrt")

# Whole-word exceptions of the algorithm: forms stemmed irregularly, and
# forms left as they are.
EXCEPTIONS = {
    "skis": "ski", "skies": "sky", "dying": "die", "lying": "lie", "tying": "tie",
    "idly": "idl", "gently": "gentl", "ugly": "ugli", "early": "earli", "only": "onli",
    "singly": "singl", "sky": "sky", "news": "news", "howe": "howe", "atlas": "atlas",
    "cosmos": "cosmos", "bias": "bias", "andes": "andes",
}
# Words left alone once step 1a has run.
STEP1A_INVARIANT = frozenset(
    ["inning", "outing", "canning", "herring", "earring", "proceed", "exceed", "succeed"]
)
# Prefixes after which region R1 starts.
R1_PREFIXES = ("gener", "commun", "arsen")

STEP2_RULES = (
    ("ational", "ate"), ("tional", "tion"), ("enci", "ence"), ("anci", "ance"),
    ("abli", "able"), ("entli", "ent"), ("izer", "ize"), ("ization", "ize"),
    ("ation", "ate"), ("ator", "ate"), ("alism", "al"), ("aliti", "al"), ("alli", "al"),
    ("fulness", "ful"), ("ousli", "ous"), ("ousness", "ous"), ("iveness", "ive"),
    ("iviti", "ive"), ("biliti", "ble"), ("bli", "ble"), ("ogi", "og"), ("fulli", "ful"),
    ("lessli", "less"), ("li", ""),
)
STEP3_RULES = (
    ("ational", "ate"), ("tional", "tion"), ("alize", "al"), ("icate", "ic"),
    ("iciti", "ic"), ("ical", "ic"), ("ful", ""), ("ness", ""), ("ative", ""),
)
STEP4_SUFFIXES = (
    "al", "ance", "ence", "er", "ic", "able", "ible", "ant", "ement", "ment", "ent",
    "ism", "ate", "iti", "ous", "ive", "ize", "ion",
)


def _is_vowel(ch: str) -> bool:
    return ch in VOWELS


def _regions(w: str) -> tuple[int, int]:
    """Start offsets of regions R1 and R2 (``len(w)`` when empty)."""

    def after_vc(start: int) -> int:
        for i in range(start + 1, len(w)):
            if not _is_vowel(w[i]) and _is_vowel(w[i - 1]):
                return i + 1
        return len(w)

    r1 = None
    for p in R1_PREFIXES:
        if w.startswith(p):
            r1 = len(p)
            break
    if r1 is None:
        r1 = after_vc(0)
    r2 = after_vc(r1) if r1 < len(w) else len(w)
    return r1, r2


def _ends_short_syllable(w: str) -> bool:
    if len(w) >= 3:
        return (not _is_vowel(w[-3])) and _is_vowel(w[-2]) and (not _is_vowel(w[-1])) and w[-1] not in "wxY"
    return len(w) == 2 and _is_vowel(w[0]) and not _is_vowel(w[1])


def _longest(w: str, suffixes) -> str | None:
    best = None
    for s in suffixes:
        if w.endswith(s) and (best is None or len(s) > len(best)):
            best = s
    return best


def _has_vowel(s: str) -> bool:
    return any(_is_vowel(c) for c in s)


@lru_cache(maxsize=500_000)
def stem(word: str | None) -> str | None:
    """Porter2 stem of one lower-case token."""
    if word is None or len(word) <= 2:
        return word
    if word in EXCEPTIONS:
        return EXCEPTIONS[word]
    w = word[1:] if word.startswith("'") else word
    if not w:
        return word
    # Mark consonant-y: initial y, and y after a vowel.
    chars = list(w)
    for i, c in enumerate(chars):
        if c == "y" and (i == 0 or _is_vowel(chars[i - 1])):
            chars[i] = "Y"
    w = "".join(chars)
    r1, r2 = _regions(w)

    # Step 0: possessives.
    s = _longest(w, ("'s'", "'s", "'"))
    if s:
        w = w[: -len(s)]

    # Step 1a.
    s = _longest(w, ("sses", "ied", "ies", "s", "us", "ss"))
    if s == "sses":
        w = w[:-2]
    elif s in ("ied", "ies"):
        w = w[:-3] + ("i" if len(w) > 4 else "ie")
    elif s == "s":
        if _has_vowel(w[:-2]):
            w = w[:-1]
    if w in STEP1A_INVARIANT:
        return w

    # Step 1b.
    s = _longest(w, ("eed", "eedly", "ed", "edly", "ing", "ingly"))
    if s in ("eed", "eedly"):
        if len(w) - len(s) >= r1:
            w = w[: -len(s)] + "ee"
    elif s:
        stem_part = w[: -len(s)]
        if _has_vowel(stem_part):
            w = stem_part
            if w.endswith(("at", "bl", "iz")):
                w += "e"
            elif w.endswith(DOUBLES):
                w = w[:-1]
            elif r1 >= len(w) and _ends_short_syllable(w):
                w += "e"

    # Step 1c.
    if len(w) > 2 and w[-1] in "yY" and not _is_vowel(w[-2]):
        w = w[:-1] + "i"

    # Step 2.
    s = _longest(w, [suf for suf, _ in STEP2_RULES])
    if s and len(w) - len(s) >= r1:
        rep = dict(STEP2_RULES)[s]
        if s == "ogi":
            if w[: -len(s)].endswith("l"):
                w = w[: -len(s)] + rep
        elif s == "li":
            if len(w) >= 3 and w[-3] in LI_ENDINGS:
                w = w[:-2]
        else:
            w = w[: -len(s)] + rep

    # Step 3.
    s = _longest(w, [suf for suf, _ in STEP3_RULES])
    if s and len(w) - len(s) >= r1:
        if s == "ative":
            if len(w) - len(s) >= r2:
                w = w[: -len(s)]
        else:
            w = w[: -len(s)] + dict(STEP3_RULES)[s]

    # Step 4.
    s = _longest(w, STEP4_SUFFIXES)
    if s and len(w) - len(s) >= r2:
        if s == "ion":
            if len(w) >= 4 and w[-4] in "st":
                w = w[:-3]
        else:
            w = w[: -len(s)]

    # Step 5.
    if w.endswith("e"):
        base = w[:-1]
        if len(base) >= r2 or (len(base) >= r1 and not _ends_short_syllable(base)):
            w = base
    elif w.endswith("l"):
        if len(w) - 1 >= r2 and w[:-1].endswith("l"):
            w = w[:-1]

    return w.replace("Y", "y")


def stem_lists(tokens: pa.Array) -> pa.Array:
    """Stems of an Arrow array of token lists; each distinct token is stemmed once (null stays null)."""
    words = tokens.flatten().dictionary_encode()
    stems = pa.array([stem(word) for word in words.dictionary.to_pylist()], words.dictionary.type)
    sizes = tokens.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
    ends = pa.array(np.append(0, np.cumsum(sizes)), pa.int32())
    return pa.ListArray.from_arrays(ends, stems.take(words.indices), mask=tokens.is_null())


@F.arrow_udf(T.ArrayType(T.StringType()))
def _stem_arrays(tokens: pa.Array) -> pa.Array:
    return stem_lists(tokens)


@F.pandas_udf(T.StringType())
def _stem_terms(terms: pd.Series) -> pd.Series:
    return terms.map(stem)


def stem_tokens(tokens: Column | str) -> Column:
    """Array of Porter2 stems, one per token, order and repeats kept."""
    return _stem_arrays(F.col(tokens) if isinstance(tokens, str) else tokens)


def stem_term(term: Column | str) -> Column:
    """Porter2 stem of a single token column."""
    return _stem_terms(F.col(term) if isinstance(term, str) else term)

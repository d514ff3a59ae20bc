"""Language identification with a Bloom filter of language bitmasks.

The filter is a table of bitmasks, one bit per language.  An n-gram of a
language sets that language's bit at a few hashed slots; the AND of the slots
of a text's n-gram gives, in one look-up, every language that has it.  A text
belongs to the language whose share of hits is highest, after correcting for
the hits that a filter as full as that language's gives by chance.

The filter is learnt from a bounded sample of labelled texts and has a fixed
size, so every task can hold it.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sentimill.llm.tables import held_out, sample_keys
from sentimill.session import ship_package
from sentimill.sources.tables import read_table

SLOT_BITS = 20
HASHES = 2
GRAM_SIZES = (3, 4)
UNKNOWN = "und"
_PRIME = np.uint64(0x9E3779B97F4A7C15)


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """Lower case of each character that is a letter; a space for all others.

    No letter lies beyond the first four planes, so the last entry, a space, stands for the rest.
    """
    lower = ((chr(c).lower() if chr(c).isalpha() else " ") for c in range(1 << 18))
    return np.array([ord(c) if len(c) == 1 else 32 for c in lower], np.uint32)


def gram_slots(text: str) -> np.ndarray:
    """Slots of all character n-grams of a text, a row for each hash function; none if it has no letter.

    Letters count in lower case, and everything else as one space between
    words, so digits, symbols and layout say nothing about the language.
    """
    codes = np.frombuffer(f" {text} ".encode("utf-32-le", "surrogatepass"), np.uint32)
    table = _letters()
    letters = table[np.minimum(codes, len(table) - 1)]
    blank = letters == 32
    if blank.all():
        return np.zeros((HASHES, 0), np.int64)
    letters = letters[~blank | np.append(True, ~blank[:-1])].astype(np.uint64)
    grams = []
    for size in GRAM_SIZES:
        total = np.full(max(0, len(letters) - size + 1), size, np.uint64)
        for k in range(size):
            total = (total + letters[k : k + len(total)]) * _PRIME
        grams.append(total)
    mixed = np.concatenate(grams)
    mixed = (mixed ^ (mixed >> np.uint64(32))) * _PRIME
    return np.stack([(mixed >> np.uint64(64 - SLOT_BITS * (h + 1))) & np.uint64((1 << SLOT_BITS) - 1) for h in range(HASHES)]).astype(np.int64)


class LanguageFilter:
    """A bit-sliced Bloom filter over the n-grams of several languages."""

    def __init__(self, languages: list[str]):
        self.languages = languages
        self.slots = np.zeros((1 << SLOT_BITS, max(1, -(-len(languages) // 64))), np.uint64)
        self.chance = np.zeros(len(languages))

    def add(self, language: str, slots: np.ndarray) -> None:
        word, bit = divmod(self.languages.index(language), 64)
        self.slots[slots.ravel(), word] |= np.uint64(1) << np.uint64(bit)

    def finish(self) -> LanguageFilter:
        """Note for each language how likely an unknown n-gram is to hit."""
        full = [((self.slots[:, i // 64] >> np.uint64(i % 64)) & np.uint64(1)).mean() for i in range(len(self.languages))]
        self.chance = np.minimum(np.array(full) ** HASHES, 0.999)
        return self

    def predict(self, text: str | None) -> tuple[str, float]:
        """The likeliest language and its share of the corrected hits of all languages."""
        if not text or not self.languages:
            return UNKNOWN, 0.0
        slots = gram_slots(text)
        if not slots.shape[1]:
            return UNKNOWN, 0.0
        masks = np.bitwise_and.reduce(self.slots[slots], axis=0)
        hits = [np.count_nonzero(masks[:, i // 64] & (np.uint64(1) << np.uint64(i % 64))) for i in range(len(self.languages))]
        share = np.array(hits) / len(masks)
        share = np.maximum((share - self.chance) / (1 - self.chance), 0)
        best = int(share.argmax())
        return self.languages[best], float(share[best] / share.sum()) if share.sum() else 0.0


def fit(samples: pd.DataFrame, least_share: float = 0.02) -> LanguageFilter:
    """Learn the filter from ``text, lang``.

    An n-gram counts for a language if ``least_share`` of its texts hold it,
    which keeps out names, typing errors and wrongly labelled texts.
    """
    learned = LanguageFilter(sorted(samples["lang"].unique()))
    for language, texts in samples.groupby("lang")["text"]:
        slots = (gram_slots(text) for text in texts)
        keys, counts = np.unique(np.concatenate([np.unique(s[0] << SLOT_BITS | s[1]) for s in slots]), return_counts=True)
        common = keys[counts >= least_share * len(texts)]
        learned.add(language, np.stack((common >> SLOT_BITS, common & ((1 << SLOT_BITS) - 1))))
    return learned.finish()


def identify_languages(docs: DataFrame, learned: LanguageFilter, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key, lang_pred, score`` for every text.

    ``lang_pred`` is a learned language, or ``und`` if the text is null or has
    no letter; ``score`` is between 0 and 1.  Every input row gives one output
    row, repeated rows and rows with a null key included.  Other columns of
    ``docs`` are left out.
    """
    ship_package(docs.sparkSession)
    sent = docs.sparkSession.sparkContext.broadcast(learned)

    def predict(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = pd.DataFrame([sent.value.predict(text) for text in batch["text"]], columns=["lang_pred", "score"])
            yield pd.concat([batch[["key"]].reset_index(drop=True), found], axis=1)

    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    kind = docs.schema[key].dataType.simpleString()
    return rows.mapInPandas(predict, f"key {kind}, lang_pred string, score double").withColumnRenamed("key", key)


def learn_languages(docs: DataFrame, key: str = "doc_id", text: str = "text", lang: str = "lang", per_language: int = 500) -> LanguageFilter:
    """Learn from at most ``per_language`` texts of each language, chosen by a hash of their keys.

    Rows with a null key, text or language teach nothing.  A table without
    any other rows gives a filter that knows no language.
    """
    labelled = docs.where(F.col(text).isNotNull()).select(F.col(key).alias("key"), F.col(lang).alias("lang")).dropna()
    chosen = F.broadcast(sample_keys(labelled, "key", "lang", per_language))
    return fit(docs.select(F.col(key).alias("key"), F.col(text).alias("text")).join(chosen, "key").select("text", "lang").toPandas())


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document, learnt from three quarters of them."""
    docs = read_table(spark, tables_dir, "documents")
    learned = learn_languages(docs.where(~held_out("doc_id")))
    return identify_languages(docs, learned).select("doc_id", held_out("doc_id").alias("held_out"), "lang_pred", "score")

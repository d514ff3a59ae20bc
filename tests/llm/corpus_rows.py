"""Small tables that the corpus tests build; all texts, names and credentials are made up."""

import random


def sentence(rng: random.Random, words: int) -> str:
    return " ".join("".join(rng.choice("abcdefgh") for _ in range(rng.randint(2, 7))) for _ in range(words))


def odd_documents(spark, extra=()):
    """Documents with null, empty, blank, very long and repeated texts, and columns that results also use."""
    rng = random.Random(7)
    texts = ["", None, "   \n", "one", "one", "🙂 é " * 50, sentence(rng, 20_000), *extra]
    rows = [(i, text, "x", 1, 0.5) for i, text in enumerate(texts)]
    rows += [rows[-1], (None, "no key here", None, None, None)]
    return spark.createDataFrame(rows, "doc_id long, text string, spans string, n_words int, score double")

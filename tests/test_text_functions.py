"""Column functions: scores, labels, tokens, stop words, n-grams, phrase cleanup, stems."""

import re

import pyarrow as pa
import pytest
from pyspark.ml.feature import NGram, StopWordsRemover, Tokenizer
from pyspark.sql import functions as F

from sentimill.functions import stemmer
from sentimill.functions.phrases import clean_grams
from sentimill.functions.scores import parse_score, sentiment_label
from sentimill.functions.stemmer import stem
from sentimill.functions.text import ngrams, remove_stopwords, tokenize

SCORES = [
    ("5", 5, 1), (" 4 ", 4, 1), ("3.7", 3, 1), ("2.9", 2, 0), ("-1", -1, 0), ("1303862400", 1303862400, 1),
    ("3\t", 3, 1), ("5.0", 5, 1), ("+4", 4, 1), ("abc", None, 0), ("", None, 0), ("1e1", None, 0),
    ("NaN", None, 0), ("99999999999", None, 0), (None, None, 0), ("4 stars", None, 0), ("５", None, 0),
    ("4 ", None, 0), ("0", 0, 0),
]


def test_parse_score_and_label(spark):
    df = spark.createDataFrame([(s,) for s, _, _ in SCORES], "raw string")
    got = df.select("raw", parse_score("raw").alias("score")).select("raw", "score", sentiment_label("score").alias("label"))
    result = {r.raw: (r.score, r.label) for r in got.collect()}
    for raw, score, label in SCORES:
        assert result[raw] == (score, label), raw


TOKEN_CASES = [
    ("A  b", ["a", "", "b"]), (" a", ["", "a"]), ("a b  ", ["a", "b"]), ("", [""]), ("  ", []),
    ("a\tb\nc", ["a", "b", "c"]), ("a\xa0b", ["a\xa0b"]), ("Good, tea!", ["good,", "tea!"]),
    ("x\r\n\x0b\x0cy", ["x", "", "", "", "y"]), ("Café AU lait", ["café", "au", "lait"]),
]


def test_tokenize_cases(spark):
    df = spark.createDataFrame([(i, t) for i, (t, _) in enumerate(TOKEN_CASES)], "id int, text string")
    got = {r.id: r.tokens for r in df.select("id", tokenize("text").alias("tokens")).collect()}
    for i, (_, expected) in enumerate(TOKEN_CASES):
        assert got[i] == expected, TOKEN_CASES[i][0]


def test_tokenize_compiles_no_pattern_per_text(spark):
    tokens = tokenize("text")
    assert re.search(r", ([^,]*), -1\)", str(tokens)).group(1) == "' '"
    df = spark.createDataFrame([("a \x0b\f\rB\t \n",), ("\r\x0b",)], "text string")
    assert [row.t for row in df.select(tokens.alias("t")).collect()] == [["a", "", "", "", "b"], []]


def test_tokenize_null_is_empty_text(spark):
    df = spark.createDataFrame([(None,)], "text string")
    assert df.select(tokenize("text").alias("t")).first().t == [""]


def test_tokenize_matches_ml_tokenizer(spark, data_root):
    texts = spark.read.parquet(f"{data_root}/odd/food_reviews.parquet").where(F.col("text").isNotNull()).select("review_id", "text")
    ours = texts.select("review_id", tokenize("text").alias("a"))
    theirs = Tokenizer(inputCol="text", outputCol="b").transform(texts).select("review_id", "b")
    bad = ours.join(theirs, "review_id").where(F.col("a") != F.col("b")).count()
    assert bad == 0


def test_stopwords_match_ml_remover(spark, data_root):
    texts = spark.read.parquet(f"{data_root}/odd/food_reviews.parquet").select("review_id", tokenize("text").alias("tokens"))
    ours = texts.select("review_id", remove_stopwords("tokens").alias("a"))
    theirs = StopWordsRemover(inputCol="tokens", outputCol="b").transform(texts).select("review_id", "b")
    assert ours.join(theirs, "review_id").where(F.col("a") != F.col("b")).count() == 0
    sample = spark.createDataFrame([(["The", "the,", "", "tea", "not", "don't"],)], "t array<string>")
    assert sample.select(remove_stopwords("t").alias("f")).first().f == ["the,", "", "tea"]


@pytest.mark.parametrize("n", [2, 3])
def test_ngrams_match_ml_ngram(spark, data_root, n):
    texts = spark.read.parquet(f"{data_root}/odd/food_reviews.parquet").select(
        "review_id", remove_stopwords(tokenize("text")).alias("tokens")
    )
    ours = texts.select("review_id", ngrams("tokens", n).alias("a"))
    theirs = NGram(n=n, inputCol="tokens", outputCol="b").transform(texts).select("review_id", "b")
    assert ours.join(theirs, "review_id").where(F.col("a") != F.col("b")).count() == 0


def test_ngram_edges(spark):
    df = spark.createDataFrame([([],), (["a"],), (["x", "", "y"],)], "t array<string>")
    got = [r.g for r in df.select(ngrams("t", 2).alias("g")).collect()]
    assert got == [[], [], ["x ", " y"]]


# Made-up one-line reviews with their hand-traced phrases under each profile.
PHRASE_CASES = [
    ("Great tea tastes good.", ["great tea", "tea tastes", "tastes good"], ["great tea", "tea tastes", "tastes good."]),
    ("hot green tea, cold milk", ["hot green", "green tea", "cold milk"], ["hot green", "green tea", "cold milk"]),
    ("best brand ever made", ["ever made"], ["best brand", "brand ever", "ever made"]),
    ("nice tea.<br /><br />buy today", [], ["nice tea.<br", "/>buy today"]),
    ("good tea  fair price", ["good tea", "fair price"], ["good tea", "fair price"]),
    ("not good coffee", ["good coffee"], ["good coffee"]),
    ("*fresh* beans daily", ["fresh* beans", "beans daily"], ["*fresh* beans", "beans daily"]),
    ("nice café", ["nice caf"], ["nice café"]),
    ("tea", [], []),
    ("1,000 bags", ["000 bags"], ["000 bags"]),
]


@pytest.mark.parametrize("profile", ["strict", "light"])
def test_phrase_cleanup_cases(spark, profile):
    from sentimill.operators.phrases import phrase_occurrences

    rows = [(i, t) for i, (t, _, _) in enumerate(PHRASE_CASES)]
    df = spark.createDataFrame(rows, "review_id long, text string").select(
        "review_id", remove_stopwords(tokenize("text")).alias("filtered")
    )
    occ = phrase_occurrences(df, profile, keep=("review_id",))
    got = {}
    for r in occ.collect():
        got.setdefault(r.review_id, []).append(r.phrase)
    for i, (text, strict, light) in enumerate(PHRASE_CASES):
        expected = strict if profile == "strict" else light
        assert sorted(got.get(i, [])) == sorted(expected), text


def test_cleanup_drops_markup(spark):
    df = spark.createDataFrame([("bread box",), ("a<b c",), ("x /> y",), ("plain words",)], "p string")
    got = [r.c for r in df.select(clean_grams(F.array("p"), "strict").alias("c")).collect()]
    assert got == [[], [], [], ["plain words"]]


# Porter2 reference pairs (word, stem) from the published algorithm's sample vocabulary.
STEM_PAIRS = """consign consign consigned consign consigning consign consignment consign consist consist
consisted consist consistency consist consistent consist consistently consist consisting consist consists consist
consolation consol consolations consol consolatory consolatori console consol consoled consol consoles consol
consolidate consolid consolidated consolid consolidating consolid consoling consol consolingly consol consols consol
consonant conson consort consort consorted consort consorting consort conspicuous conspicu conspicuously conspicu
conspiracy conspiraci conspirator conspir conspirators conspir conspire conspir conspired conspir conspiring conspir
constable constabl constables constabl constance constanc constancy constanc constant constant knack knack
knackeries knackeri knacks knack knag knag knave knave knaves knave knavish knavish kneaded knead kneading knead
knee knee kneel kneel kneeled kneel kneeling kneel kneels kneel knees knee knell knell knelt knelt knew knew
knick knick knif knif knife knife knight knight knightly knight knights knight knit knit knits knit knitted knit
knitting knit knives knive knob knob knobs knob knock knock knocked knock knocker knocker knockers knocker
knocking knock knocks knock knopp knopp knot knot knots knot caresses caress ponies poni ties tie cats cat
feed feed agreed agre plastered plaster sized size hopping hop happy happi relational relat conditional condit
hopeful hope goodness good generate generat communication communic arsenal arsenal tastes tast tasted tast
coffee coffe cookies cooki running run delicious delici generously generous skies sky dying die news news
tea's tea tastes. tastes.""".split()


def test_porter2_reference_pairs():
    bad = [(w, e, stem(w)) for w, e in zip(STEM_PAIRS[::2], STEM_PAIRS[1::2]) if stem(w) != e]
    assert bad == []
    assert stem("") == "" and stem(None) is None


def test_each_distinct_token_of_a_batch_is_stemmed_once(monkeypatch):
    asked = []
    monkeypatch.setattr(stemmer, "stem", lambda word: asked.append(word) or stem(word))
    lists = [["skipped"], ["cats", "teas", "cats"], None, [], ["", "teas"], ["running"]]
    found = stemmer.stem_lists(pa.array(lists, pa.list_(pa.string())).slice(1))
    assert found.to_pylist() == [["cat", "tea", "cat"], None, [], ["", "tea"], ["run"]]
    assert sorted(asked) == ["", "cats", "running", "teas"]


def test_stem_udf_keeps_order_and_repeats(spark):
    from sentimill.operators.normalize import add_stems

    df = spark.createDataFrame([(["tastes", "", "tastes", "running"],), ([],)], "filtered array<string>")
    got = [r.stems for r in add_stems(df).collect()]
    assert got == [["tast", "", "tast", "run"], []]


def test_tokenize_and_stopwords_match_ml_on_generated_text(spark):
    from hypothesis import given, settings
    from hypothesis import strategies as st

    alphabet = st.sampled_from(list("abAB é,.!'\t\n\r\x0b\x0c\xa0") + ["the", "Not", "don't", "tea", "  "])
    texts = st.lists(st.lists(alphabet, max_size=12).map("".join), min_size=50, max_size=120)

    @settings(max_examples=4, deadline=None, derandomize=True)
    @given(texts)
    def check(batch):
        df = spark.createDataFrame(list(enumerate(batch)), "id int, text string")
        ours = df.select("id", tokenize("text").alias("a"), remove_stopwords(tokenize("text")).alias("fa"))
        ml = StopWordsRemover(inputCol="b", outputCol="fb").transform(Tokenizer(inputCol="text", outputCol="b").transform(df))
        bad = ours.join(ml, "id").where((F.col("a") != F.col("b")) | (F.col("fa") != F.col("fb")))
        assert bad.count() == 0

    check()


def _strict_reference(piece):
    import re

    if any(m in piece for m in ("/><", "br", "<", "/>")):
        return None
    out = re.sub(r"[^A-Za-z0-9 ]+\Z", "", re.sub(r"^[^A-Za-z0-9 ]+", "", piece.strip(" "))).strip(" ")
    return out if " " in out else None


def _light_reference(piece):
    if "/><br" in piece:
        return None
    out = piece.strip(" ")
    return out if " " in out else None


def test_phrase_cleanup_matches_python_on_generated_pieces(spark):
    from hypothesis import given, settings
    from hypothesis import strategies as st

    chars = st.sampled_from(list("ab Z9*.,!'é<>/") + ["br", "\U0001F600", "/><br", "  "])
    pieces = st.lists(st.lists(chars, max_size=10).map("".join), min_size=50, max_size=150)

    @settings(max_examples=4, deadline=None, derandomize=True)
    @given(pieces)
    def check(batch):
        df = spark.createDataFrame(list(enumerate(batch)), "id int, p string")
        got = df.select("id", clean_grams(F.array("p"), "strict").alias("s"), clean_grams(F.array("p"), "light").alias("l"))
        for r in got.collect():
            pieces = batch[r.id].split(",")
            assert r.s == [p for p in map(_strict_reference, pieces) if p is not None], batch[r.id]
            assert r.l == [p for p in map(_light_reference, pieces) if p is not None], batch[r.id]

    check()

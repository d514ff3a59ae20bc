"""The corpus pipeline end to end."""

import corpus_pipeline
from corpus_rows import odd_documents


def test_stages_take_effect(spark, data_root):
    folder = f"{data_root}/sf0.001"
    documents = docs = spark.read.parquet(f"{folder}/documents.parquet")
    sizes = [docs.count()]
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, folder).cache()
        assert docs.dtypes == documents.dtypes
        sizes.append(docs.count())
    assert sizes[0] > sizes[1] > sizes[2] >= sizes[3] == sizes[4] > 0.5 * sizes[0]
    assert docs.where(r"text rlike '[a-z0-9]@[a-z0-9]+\\.'").count() == 0
    assert docs.where("n_chars <> length(text)").count() == 0
    packed = corpus_pipeline.run(spark, folder)
    assert packed.select("doc_id").distinct().count() == sizes[-1]


def test_one_of_repeated_rows_stays(spark):
    docs = odd_documents(spark, ["told once", "told again"])
    kept = corpus_pipeline.keep_one_of_each(spark, docs.union(docs), "")
    assert kept.columns == docs.columns
    # Document 4 has the text of document 3.
    assert sorted(r["doc_id"] for r in kept.where("doc_id is not null").collect()) == [0, 1, 2, 3, 5, 6, 7, 8]
    assert kept.where("doc_id is null").count() == 1


def test_empty_table(spark, data_root):
    folder = f"{data_root}/sf0.001"
    docs = spark.read.parquet(f"{folder}/documents.parquet").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, folder).count() == 0

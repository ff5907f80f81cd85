"""The corpus pipeline, stage by stage, over a small table."""

import os

import corpus_pipeline


def test_each_stage_works_on_what_the_last_one_kept(spark, sf0001):
    docs = spark.read.parquet(os.path.join(sf0001, "documents.parquet"))
    columns, ids = docs.columns, {r.doc_id for r in docs.select("doc_id").collect()}
    kept = [len(ids)]
    for name, stage in corpus_pipeline.STAGES:
        docs = corpus_pipeline.stored(stage(spark, docs, sf0001), "stage")
        own = [r.doc_id for r in docs.select("doc_id").collect()]
        assert set(own) <= ids and len(set(own)) == len(own), name
        assert name == "encoding" or docs.columns == columns
        ids = set(own)
        kept.append(len(ids))
    assert kept[0] > kept[-1] > kept[0] / 2 and kept[-1] == kept[-2]
    assert docs.where("not restored").count() == 0


def test_line_counts_of_the_documents_stay(spark):
    docs = spark.createDataFrame([(1, "a\nb", 3, 77)], "doc_id long, text string, n_chars long, n_lines int")
    assert [tuple(r) for r in corpus_pipeline.drop_lines(spark, docs, "").collect()] == [(1, "a\nb", 3, 77)]

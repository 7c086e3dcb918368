"""The stages of the corpus pipeline on the small tables."""

from __future__ import annotations

import os

import pyarrow.parquet as pq
from pyspark.sql import functions as F

import corpus_pipeline


def test_stages_keep_columns_and_shrink_the_corpus(spark, data_dir, tmp_path):
    root = os.path.join(data_dir, "sf0.001")
    docs = spark.read.parquet(f"{root}/documents.parquet")
    columns, counts = docs.columns, [docs.count()]
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, docs, root).write.parquet(str(tmp_path / name))
        docs = spark.read.parquet(str(tmp_path / name))
        counts.append(docs.count())
        assert docs.columns == columns or name == "byte_pairs"
    start, good, single, cut, mixed, encoded = counts
    assert start > good > single == cut < mixed == encoded
    assert docs.where("n_tokens * 4 <> length(ids)").count() == 0


def test_encoding_keeps_the_order_of_the_mix(spark, data_dir, tmp_path):
    root = os.path.join(data_dir, "sf0.001")
    docs = spark.read.parquet(f"{root}/documents.parquet")
    mixed = corpus_pipeline.mix_sources(spark, docs, root)
    order = [r.doc_id for r in mixed.collect()]
    mixed.repartitionByRange(5, F.monotonically_increasing_id()).write.parquet(str(tmp_path / "mix"))
    encoded = corpus_pipeline.encode(spark, spark.read.parquet(str(tmp_path / "mix")), root)
    encoded.write.parquet(str(tmp_path / "ids"))
    files = sorted((tmp_path / "ids").glob("part-*"))
    assert [i for f in files for i in pq.read_table(f, columns=["doc_id"])["doc_id"].to_pylist()] == order


def test_stages_take_empty_and_null_rows(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    docs = spark.read.parquet(f"{root}/documents.parquet")
    nulls = spark.createDataFrame([(None,) * len(docs.columns)] * 2, docs.schema)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs.limit(0), root).count() == 0
        assert stage(spark, nulls, root).count() <= 2

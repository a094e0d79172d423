"""The pipeline over stored and over odd tables: stages keep the document columns and the last packs everything."""

from __future__ import annotations

import os

import pytest

import corpus_pipeline
from trailwatch.llm.mixing import mix_sources


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_stages(spark, data_root, name):
    folder = os.path.join(data_root, name)
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    columns = docs.columns
    for label, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.stored(stage(spark, docs, folder), label.replace(" ", "-"))
        assert docs.columns == columns and not docs.isEmpty()
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, folder)
    assert packed.where("piece = 0").count() == docs.count()


def test_mixed_documents_keep_the_order_of_the_mixture(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    docs = spark.read.parquet(f"{folder}/documents.parquet").repartition(4)
    rows = mix_sources(docs).select("doc_id", "mix_block", "mix_order").collect()
    expected = [r.doc_id for r in sorted(rows, key=lambda r: (r.mix_block, r.mix_order))]
    assert [r.doc_id for r in corpus_pipeline.mix(spark, docs, folder).collect()] == expected

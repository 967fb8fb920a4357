"""The stages one after another over a whole small table."""

import os

import corpus_pipeline
from regexmine.llm.common import read


def test_stages_keep_clean_documents_and_their_columns(spark, data_root):
    folder = os.path.join(data_root, "odd")
    if not os.path.isdir(folder):
        folder = os.path.join(data_root, "sf0.01")
    docs = read(spark, folder, "documents")
    left, columns = docs.count(), docs.columns
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, folder).checkpoint()
        assert docs.columns == columns, name
        now = docs.count()
        assert 0.6 * left < now <= left, name
        left = now
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, folder)
    assert packed.select("doc_id").distinct().count() == docs.select("doc_id").distinct().count()


def test_an_empty_table_passes_all_stages(spark, small_dir):
    docs = read(spark, small_dir, "documents").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, small_dir).checkpoint()
    assert docs.count() == 0

"""The pipeline's stages on odd documents and on a whole table."""

import corpus_pipeline
from tests.conftest import tables_dir


def test_stages_keep_the_columns_of_documents(corpus_spark, docs):
    left = docs
    for name, stage in corpus_pipeline.STAGES[:-1]:
        before, left = left, stage(corpus_spark, left, tables_dir("sf0.001"))
        assert left.columns == docs.columns, name
        assert left.count() <= before.count()
    assert {r.doc_id for r in left.collect()} == {1, 8, 9, 10, 12, 13, None}


def test_pipeline_runs(corpus_spark):
    assert corpus_pipeline.run(corpus_spark, tables_dir("sf0.001")).filter("taken > 0").count() > 50

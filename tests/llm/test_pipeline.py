import os

import corpus_pipeline
from fleetlake.llm.common import read_table


def test_stages_keep_columns_and_pass_on_fewer_documents(spark, small_dir):
    docs = read_table(spark, small_dir, "documents")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = spark.createDataFrame(stage(spark, docs, small_dir).collect(), docs.schema)
        assert kept.columns == docs.columns and 0 < kept.count() <= docs.count(), name
        docs = kept
    assert corpus_pipeline.run(spark, small_dir).count() == docs.count()


def test_odd_rows_pass(spark, small_dir):
    odd = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    assert corpus_pipeline.run(spark, odd).count() > 0
    empty = read_table(spark, small_dir, "documents").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, empty, small_dir).count() == 0


def test_the_corpus_pipeline_keeps_looser_copies(spark):
    words = [f"w{i}" for i in range(60)]
    loose = " ".join("other" if i in (15, 45) else word for i, word in enumerate(words))
    docs = spark.createDataFrame([(1, " ".join(words)), (2, loose)], "doc_id bigint, text string")
    assert corpus_pipeline.drop_near_duplicates(spark, docs, "").count() == 2

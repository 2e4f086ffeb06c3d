"""The pipeline over small made-up documents, odd rows included."""

import corpus_pipeline
from callscope.session import run_dir
from tests.llm.rows import frame, texts


def test_every_stage_passes_its_columns_on(spark):
    root = run_dir(spark, "test-corpus")
    rows = texts()
    docs = frame(spark, rows)
    docs.write.parquet(f"{root}/documents.parquet")
    spark.createDataFrame([(i, 1) for i, _ in rows], "doc_id long, quality int").write.parquet(f"{root}/labels.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, docs, root).columns == docs.columns
        assert stage(spark, docs.filter("false"), root).count() == 0
    packed = corpus_pipeline.run(spark, root)
    assert packed.columns[:3] == ["doc_id", "piece", "start"] and packed.select("doc_id").distinct().count() > 30

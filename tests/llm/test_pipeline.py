"""The corpus pipeline on a small corpus and on none."""

import corpus_pipeline


def test_stages_keep_the_columns_and_clean_documents(spark, odd_dir):
    start = docs = spark.read.parquet(f"{odd_dir}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        left = stage(spark, docs, odd_dir)
        assert left.columns == start.columns, name
        assert 0.6 * docs.count() < left.count() <= docs.count(), name
        docs = left.checkpoint()
    for name, stage in corpus_pipeline.STAGES:
        assert stage(spark, start.limit(0), odd_dir).collect() == [], name


def test_run_gives_a_mix(spark, small_dir):
    assert corpus_pipeline.run(spark, small_dir).count() > 100

"""The corpus pipeline on a small table with odd rows."""

import corpus_pipeline


def test_stages_keep_clean_documents_and_their_columns(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/odd/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:3]:
        kept = stage(spark, docs, f"{data_dir}/odd")
        assert kept.columns == docs.columns, name
        assert 0.8 * docs.count() < kept.count() <= docs.count(), name
    sharded = corpus_pipeline.run(spark, f"{data_dir}/odd")
    assert sharded.columns == [*docs.columns, "shard", "slot"] and sharded.select("shard").distinct().count() == 24


def test_one_of_repeated_rows_and_of_near_copies_stays(spark):
    text = " ".join(f"word{i}" for i in range(90))  # made up for the test
    rows = [(7, text, "p"), (7, text, "p"), (7, text, "p"), (9, f"{text} more", "p"), (8, "something else", "p"), (10, None, "p"), (11, "", "p"), (8, "something else", "p")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, place string")
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, "")
    assert sorted(r.doc_id for r in kept.collect()) == [7, 8, 10, 11] and kept.columns == docs.columns
    assert corpus_pipeline.drop_near_duplicates(spark, docs.limit(0), "").isEmpty()

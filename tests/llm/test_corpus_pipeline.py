import random

import corpus_pipeline

from .made_up import corpus, documents, prose, stored, vocabulary


def test_stages_keep_columns_and_shard_everything(spark, tmp_path):
    rng, words = random.Random(2), vocabulary()
    rows = corpus() + [(500 + i, prose(rng, words, 60), "en", "s1", 0) for i in range(30)]
    folder = stored(documents(spark, rows), tmp_path)
    stored(spark.createDataFrame([(1, rows[-1][1]), (2, None)], "item_id long, text string"), tmp_path, "benchmark")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for number, (_, stage) in enumerate(corpus_pipeline.STAGES):
        out = stage(spark, docs, folder)
        out.write.parquet(f"{folder}/{number}")
        before, docs = docs, spark.read.parquet(f"{folder}/{number}")
        if number < 4:
            assert docs.columns == before.columns and docs.count() > 0
    assert docs.columns == [*before.columns, "shard", "slot"] and docs.count() == before.count()
    assert not docs.where(docs["text"] == rows[-1][1]).count()
    assert corpus_pipeline.run(spark, folder).count() == docs.count()


def test_no_documents(spark, tmp_path):
    folder = stored(documents(spark, []), tmp_path)
    stored(spark.createDataFrame([], "item_id long, text string"), tmp_path, "benchmark")
    assert corpus_pipeline.run(spark, folder).count() == 0

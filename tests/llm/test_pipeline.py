import os

import corpus_pipeline


def test_stages_keep_the_columns_and_drop_rows(spark, data_dir):
    folder = os.path.join(data_dir, "odd")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    counts, columns = [docs.count()], docs.columns
    for name, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, folder).cache()
        counts.append(docs.count())
        if name != "tokens":
            assert docs.columns == columns
    assert counts == sorted(counts, reverse=True)
    assert counts[-1] == counts[-2] > counts[0] / 2

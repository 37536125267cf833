"""How similar two documents must be to count as near duplicates."""

import corpus_pipeline


def test_pipeline_drops_documents_from_80_percent_on(spark):
    # 100 shingles of which 10 differ: 90 shared of 110, or 0.82; with 15 others 85 of 115, or 0.74.
    words = [f"w{i}" for i in range(104)]
    rows = [(1, " ".join(words)), (2, " ".join(words[:94] + [f"x{i}" for i in range(10)])),
            (3, " ".join([f"y{i}" for i in range(15)] + words[15:]))]
    kept = corpus_pipeline.drop_near_duplicates(spark, spark.createDataFrame(rows, "doc_id long, text string"), "")
    assert sorted(r.doc_id for r in kept.collect()) == [1, 3]

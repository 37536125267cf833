"""Benchmark items whose edited copies stand in many documents."""

import random

from tradeflow.llm import decontamination


def test_frequent_edited_copies_are_found(spark):
    rng = random.Random(9)
    word = lambda: "".join(rng.choice("abcdefghijkl") for _ in range(5))
    item = [word() for _ in range(40)]
    edited = [w if k % 5 else "changed" for k, w in enumerate(item)]
    docs = [(i, " ".join([word() for _ in range(30)] + (edited if i else item) + [word() for _ in range(30)])) for i in range(41)]
    got = decontamination.find_copies(spark.createDataFrame(docs, "doc_id long, text string"),
                                      spark.createDataFrame([(1, " ".join(item))], "item_id long, text string")).collect()
    assert {r.doc_id for r in got} == set(range(41)) and all(r.score >= 0.7 for r in got)

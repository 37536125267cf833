"""Documents whose id occurs with several texts."""

from tradeflow.llm import near_duplicates


def test_near_copies_of_every_text_of_an_id_are_linked(spark):
    text = lambda name: [f"{name}{i}" for i in range(100)]
    rows = []
    for i in range(20):
        for part in "abc":
            rows.append((i, " ".join(text(f"{part}{i}-"))))
            rows.append((100 + 10 * i + ord(part) % 3, " ".join([*text(f"{part}{i}-")[:-2], "other", "end"])))
    got = near_duplicates.similar_groups(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert all(r.component_id == (r.doc_id if r.doc_id < 100 else (r.doc_id - 100) // 10) for r in got)

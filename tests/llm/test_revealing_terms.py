"""Names that give an address away, wherever they stand."""

from tradeflow.llm import privacy


def test_revealing_terms_are_hidden_everywhere(spark):
    # Names and addresses are made up for the test.
    far = "nothing to see here " * 5
    rows = [(i, f"{i} Zebulon writes from zebulon@mail.example {far} and ZEBULON, not Zebulons, signs") for i in range(8)]
    rows += [(8, "no address, but Zebulon"), *[(i, f"{i} one writes from here, and see nothing") for i in range(9, 90)]]
    frame = spark.createDataFrame(rows, "doc_id long, text string")
    clean = {r.doc_id: r.text for r in privacy.remove_personal_data(frame).collect()}
    assert clean[3] == f"3 [TERM] writes from [EMAIL] {far} and [TERM], not Zebulons, signs"
    assert clean[8] == "no address, but [TERM]"
    spans = {r.doc_id: r.spans for r in privacy.find_personal_data(frame).collect()}
    assert spans[8] == "term:16:23"

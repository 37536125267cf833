"""Places of personal data against Python's own patterns, on random and on very long made-up texts."""

import random
import re
import time

from tradeflow.llm import privacy

PATTERNS = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}


def luhn(digits):
    return sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0


def valid(kind, value):
    digits = re.sub("[^0-9]", "", value)
    return {"email": True, "ip": all(int(p) < 256 for p in value.split(".")) if kind == "ip" else None,
            "card": 13 <= len(digits) <= 19 and luhn(digits), "phone": 9 <= len(digits) <= 15}[kind]


def expected(text):
    return ",".join(f"{k}:{m.start()}:{m.end()}" for k, p in PATTERNS.items() for m in re.finditer(p, text) if valid(k, m[0]))


def test_places_equal_python_patterns(spark):
    rng = random.Random(8)
    parts = ["1", "23", "4539 1488 0343 6467", "4539148803436467", " ", "-", ".", "@", "a", "b.c", "+", "(", "10.0.0.1", "é", "\U0001F600", "+49 30 1234567", "x@y.example", ","]
    texts = ["".join(rng.choices(parts, k=rng.randint(1, 40))) for _ in range(1_500)]
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert {r.doc_id: re.sub(",?term.*", "", r.spans) for r in privacy.find_personal_data(frame).collect()} == {i: expected(t) for i, t in enumerate(texts)}


def test_texts_full_of_numbers_and_addresses(spark):
    texts = [",".join(map(str, range(200_000))), " ".join(f"u{i}@mail.example" for i in range(30_000))]
    started = time.time()
    found = {r.doc_id: r.spans for r in privacy.find_personal_data(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()}
    assert found == {i: expected(t) for i, t in enumerate(texts)}
    assert time.time() - started < 90


def test_words_cut_by_the_window_are_no_terms(spark):
    # Names and addresses are made up for the test.
    gap = "x" * 36
    rows = [(i, f"{i} together {gap} bob@mail.example {gap} father") for i in range(8)] + [(9, "i saw her at the lake, fat her")]
    rows += [(i, f"{i} something else") for i in range(10, 90)]
    clean = {r.doc_id: r.text for r in privacy.remove_personal_data(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert clean[9] == "i saw her at the lake, fat her"

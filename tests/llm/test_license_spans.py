"""Spans of license notices against a plain search of every place."""

import random
import re

from tradeflow.llm import licenses

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def test_phrases_equal_a_plain_search(spark):
    rng = random.Random(3)
    # Made-up texts from the words of the phrases, so that many places nearly match.
    parts = "CC by cc-by general public license all rights reserved of the é 1".split()
    texts = [rng.choice(["", " ", ". "]) + rng.choice([" ", ", "]).join(rng.choices(parts, k=rng.randint(0, 40))) for _ in range(300)]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r for r in licenses.find_licenses(rows).collect()}
    for i, text in enumerate(texts):
        w = WORD.findall(text.lower())
        places = [(k, label) for phrase, label in licenses.PHRASES.items() for k in range(len(w)) if w[k:k + len(phrase.split())] == phrase.split()]
        starts = [k for k, _ in places]
        assert (got[i].n_words, got[i].n_base, got[i].first_word, got[i].last_word, got[i].base_labels) == (
            len(w), len(places), min(starts, default=None), max(starts, default=None), ",".join(sorted({label for _, label in places})))


def test_edited_notices_are_found_where_they_stand(spark):
    notice = next(n for n, label in licenses.NOTICES.items() if label == "mit").split()
    changed = [*notice[:4], "and", *notice[4:9], "each", *notice[10:14], *notice[15:]]      # one word added, changed and left out
    shuffled = random.Random(1).sample(notice, len(notice))
    # Pairs of the notice all over the text, without a copy of it.
    scattered = [w for i in range(len(notice) - 1) for w in (*notice[i:i + 2], *["other"] * 9)]
    texts = {1: ["x"] * 50 + notice + ["y"] * 7 + changed, 2: shuffled, 3: scattered, 4: notice[:8], 5: notice * 300, 6: None}
    docs = spark.createDataFrame([(i, t and " ".join(t), "s") for i, t in texts.items()], "doc_id long, text string, label string")
    spans = {}
    for r in licenses.license_spans(docs).collect():
        spans.setdefault(r.doc_id, []).append((r.first, r.last, r.label, round(r.share * len(notice))))
    n = len(notice)
    assert sorted(spans.pop(1)) == [(50, 50 + n, "mit", n), (57 + n, 57 + 2 * n, "mit", n - 3)]
    assert sorted(spans.pop(5)) == [(k * n, k * n + n, "mit", n) for k in range(300)]
    assert spans == {}


def test_alignment_finds_the_nearest_run():
    assert licenses.align(["a", "b", "c"], ["x", "a", "b", "c", "y"]) == (0, 1, 4)
    assert licenses.align(["a", "b", "c"], ["a", "q", "b", "c"])[0] == 1
    assert licenses.align(["a"], []) == (1, 0, 0)

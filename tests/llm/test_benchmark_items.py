"""Benchmark items in texts: short ones, a phrase that very many items share, and alignment of all pairs."""

import random
import time

import numpy as np

from tradeflow.llm import decontamination as d


def scores(texts, items):
    find = d._copies({i: tuple(d.words_of(t)) for i, t in items.items()}, 0.6)()
    return [{c["item"]: c["score"] for c in found} for found in find(texts)[0]]


def test_short_items_are_found_anywhere():
    items = {1: "Quartz lantern", 2: "zebra", 3: "one two three"}
    assert scores(["a quartz lantern here", "quartz lantern", "a quartz, LANTERN", "quartz", "lantern quartz", "my zebra.", None, "", "one two three"], items) == [
        {1: 1.0}, {1: 1.0}, {1: 1.0}, {}, {}, {2: 1.0}, {}, {}, {3: 1.0}]


def test_found_copies_equal_the_alignment_of_all_pairs():
    rng = random.Random(2)
    vocabulary = [f"w{i}" for i in range(60)]
    items = {i: " ".join(rng.choices(vocabulary, k=rng.randint(3, 25))) for i in range(60)}
    texts = []
    for i in range(150):
        copy = [w for w in items[i % 60].split() for w in ([w] if rng.random() > 0.12 else rng.choice([[], ["new"], [w, "more"]]))]
        texts.append(" ".join(rng.choices(vocabulary, k=20) + copy + rng.choices(vocabulary, k=20)))
    number = {w: n for n, w in enumerate([*vocabulary, "new", "more"])}
    code = lambda t: np.array([number[w] for w in t.split()])
    for text, found in zip(texts, scores(texts, items)):
        grams = {tuple(text.split()[k:k + 3]) for k in range(len(text.split()))}
        for i, item in items.items():
            ws = item.split()
            if any(tuple(ws[k:k + 3]) in grams for k in range(len(ws) - 2)):
                score = d.align(code(item), code(text))
                assert abs(found.get(i, 0) - score) < 1e-9 or score < 0.6 and i not in found


def test_a_phrase_of_very_many_items_costs_little():
    items = {i: f"which of the following is number {i} of group {i // 7} in list {i // 50}" for i in range(50_000)}
    find = d._copies({i: tuple(d.words_of(t)) for i, t in items.items()}, 0.6)()
    texts = [f"tell me which of the following words {k} is right" for k in range(20)]
    find(texts[:1])
    started = time.time()
    assert find(texts) == [[[]] * 20]
    assert time.time() - started < 2

"""Language model scores against counts in plain Python, over several blocks and parts."""

import math
import random
from collections import Counter

import pytest

from tradeflow.llm import language_model


def plain_scores(texts):
    """Number of words and score of every text, from counts over all of them."""
    words = [(t or "").lower().split() for t in texts]
    pairs = [list(zip(["\n", *w], w)) for w in words]
    pair = Counter(p for ps in pairs for p in ps)
    context, word = Counter(), Counter()
    for (a, b), n in pair.items():
        context[a] += n
        word[b] += n
    total = sum(word.values())
    log = lambda a, b: math.log(pair[a, b] / context[a] if pair[a, b] >= 2 else 0.4 * word[b] / total)
    return [(len(ps), sum(log(*p) for p in ps) / len(ps) if ps else None) for ps in pairs]


@pytest.mark.parametrize("block, long, part", [(1024, 20_000, 8_000_000), (4, 60, 100)])
def test_scores_equal_plain_counts(spark, monkeypatch, block, long, part):
    for name, value in (("BLOCK", block), ("LONG", long), ("PART", part)):
        monkeypatch.setattr(language_model, name, value)
    rng = random.Random(5)
    # Made-up texts: random words, repeated rows, nulls, blanks, odd white space and one long text.
    texts = [" ".join(rng.choices("a b c D é word other ,".split(), k=rng.randint(0, 30))) for _ in range(60)]
    texts += [None, "", " \n\t ", texts[0], texts[0], "a　b\x1cc\n", "a b " * 20_000]
    docs = spark.createDataFrame([(i, t, 1.5, "s") for i, t in enumerate(texts)], "doc_id int, text string, score double, block string")
    got = {r.doc_id: (r.n_words, r.score) for r in language_model.score_documents(docs.repartition(3, "doc_id")).collect()}
    assert len(got) == len(texts)
    for i, (n, score) in enumerate(plain_scores(texts)):
        assert got[i] == (n, None if score is None else pytest.approx(score))


def test_ids_may_repeat_or_be_null(spark):
    docs = spark.createDataFrame([(1, "a b"), (1, "a b"), (None, "a")], "doc_id long, text string")
    assert sorted((r.doc_id or 0, r.n_words) for r in language_model.score_documents(docs).collect()) == [(0, 1), (1, 2), (1, 2)]

"""Misspelled words that take many endings."""

from tradeflow.llm import toxicity
from tradeflow.llm.fuzzy import EXACT, FUZZY, STEM, FuzzyTrie


def test_stems_allow_one_edit():
    # Insults are made up for the test.
    trie = FuzzyTrie(["grumbag"], ["snorple", "blip"])
    assert trie.find("snorpled") == ("snorple", STEM) and trie.find("grumbag") == ("grumbag", EXACT)
    assert all(trie.find(w) == ("snorple", FUZZY) for w in ("snarpled", "snrples", "snoorpleish", "norpleic", "snarple"))
    assert all(trie.find(w) is None for w in ("snorplish", "snarpel", "blap", "blaps", "snorp"))


def test_misspelled_inflected_terms_are_hits():
    rows = [("snorple*", 0, 40), ("snorple", 0, 12), ("snorples", 0, 14), ("snorpleic", 0, 14)]
    words, stems = toxicity.choose_terms(rows, toxicity.Training())
    assert (words, stems) == (("snorple",), ("snorple",))
    features = toxicity.feature_function(words, stems, toxicity.stem_forms(rows, stems))
    assert all(features(f"you {w} there")[FUZZY] > 0 for w in ("snarples", "snorplas", "snorplaic", "snorpla"))

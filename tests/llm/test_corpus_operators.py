"""The corpus operators against plain versions on small rows, odd ones included."""

import hashlib
import itertools
import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tradeflow.llm import (bpe, decontamination, language_model, licenses, near_duplicates, neighbours, privacy, quality,
                           sharding, toxicity)
from tradeflow.llm.fuzzy import EXACT, FUZZY, STEM, FuzzyTrie

# Invented texts: null, empty, blanks only, repeated rows, a long one, null and repeated ids.
ODD = [(1, None), (2, ""), (3, " \n\t "), (4, "one two three four five six"), (5, "one two three four five six"),
       (5, "one two three four five six"), (None, "a b"), (6, "word " * 30_000 + "é　\U0001F600 end"), (7, "x" * 50_000)]


@pytest.fixture(scope="module")
def odd_docs(spark):
    return spark.createDataFrame([(*r, "s", 1) for r in ODD], "doc_id long, text string, row string, score int")


@pytest.fixture(scope="module")
def no_docs(spark):
    return spark.createDataFrame([], "doc_id long, text string, source string, lang string")


def test_encoding_equals_the_tokenizer(spark, odd_docs, no_docs):
    definition = bpe.read_definition()
    tokenizer = bpe.load_tokenizer(definition)
    expected = Counter()
    for i, text in ODD:
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids
        expected[i, len(ids), hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest(), hashlib.sha256((text or "").encode()).hexdigest()] += 1
    assert Counter(map(tuple, bpe.encoding_digests(odd_docs, definition).collect())) == expected
    few_frequent = bpe.decode_ids(bpe.encode_texts(odd_docs, definition, ["doc_id"], frequent=2), definition)
    assert Counter((r.doc.doc_id, r.text) for r in few_frequent.collect()) == Counter((i, t or "") for i, t in ODD)
    assert bpe.encoding_digests(no_docs, definition).count() == 0


def test_words_are_cut_where_the_tokenizer_cuts():
    definition = bpe.read_definition()
    tokenizer, split = bpe.load_tokenizer(definition), bpe.splitter(bpe.added_tokens(definition))
    rng = random.Random(2)
    parts = [" ", "  ", "\n", "\t", "a", "B", "'s", "é", "　", "\xa0", "\x85", "\x1c", "1", "!", "<|endoftext|>", "\r\n", "\x00"]
    for _ in range(5_000):
        text = "".join(rng.choice(parts) for _ in range(rng.randint(0, 9)))
        ids = [i for w in split(text) for i in tokenizer.encode(bpe.word_text(w), add_special_tokens=False).ids]
        assert ids == tokenizer.encode(text, add_special_tokens=False).ids, repr(text)


def test_words_of_whole_batches_are_cut_where_the_tokenizer_cuts():
    definition = bpe.read_definition()
    tokenizer, split = bpe.load_tokenizer(definition), bpe.batch_splitter(bpe.added_tokens(definition))
    rng = random.Random(3)
    parts = [" ", " ", "\n", "a", "B", "'s", "é", "1", "!", "c", "\t", "\x85", "　", "<|endoftext|>"]
    texts = [None, "", *("".join(rng.choice(parts[:rng.choice([10, 14])]) for _ in range(rng.randint(0, 9))) for _ in range(5_000))]
    seen = Counter()
    for part, words, number in split(pa.RecordBatch.from_pydict({"text": pa.array(texts, pa.string())})):
        words = iter(words.to_pylist())
        for text, n in zip(part.column("text").to_pylist(), number):
            ids = [i for w in itertools.islice(words, int(n)) for i in tokenizer.encode(bpe.word_text(w), add_special_tokens=False).ids]
            assert ids == tokenizer.encode(text or "", add_special_tokens=False).ids, repr(text)
            seen[text] += 1
        assert next(words, None) is None
    assert seen == Counter(texts)


def test_rare_words_are_joined_before_the_texts_are_moved(spark, odd_docs):
    """Else the shuffle files of both joins lie on disk together, more than the texts themselves take."""
    encoded = bpe.encode_texts(odd_docs, bpe.read_definition(), ["doc_id"], frequent=2)
    assert encoded._jdf.queryExecution().executedPlan().toString().count("Join ") == 1


def test_language_model_equals_direct_counts(spark, no_docs):
    texts = {1: "a b a b c", 2: "a b", 3: "", 4: None, 5: "z"}
    pairs = {i: list(zip(["\n", *(t or "").split()], (t or "").split())) for i, t in texts.items()}
    every = [p for ps in pairs.values() for p in ps]
    pair, context, word = Counter(every), Counter(a for a, _ in every), Counter(b for _, b in every)
    log = lambda a, b: np.log(pair[a, b] / context[a]) if pair[a, b] >= 2 else np.log(0.4 * word[b] / len(every))
    got = {r.doc_id: r for r in language_model.score_documents(spark.createDataFrame(list(texts.items()), "doc_id long, text string")).collect()}
    for i, ps in pairs.items():
        assert got[i].n_words == len(ps)
        assert got[i].score == (pytest.approx(np.mean([log(*p) for p in ps])) if ps else None)
    assert language_model.score_documents(no_docs).count() == 0


def test_neighbours_are_found_with_ties_in_order(spark):
    rng = np.random.RandomState(1)
    centres = rng.normal(size=(30, 16))
    rows = [(i, (centres[i % 30] + rng.normal(size=16) * 0.4).astype("f4").tolist()) for i in range(3_000)]
    rows += [(i, rows[0][1]) for i in range(3_000, 3_200)]                    # one vector many times
    rows += [(9_000, None), (9_001, [0.0] * 16), (9_050, [float("nan")] * 16), (None, rows[5][1])]
    rule = neighbours.Search(sample=1_000, leaf=40, block=64)
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    got = neighbours.nearest_neighbours(frame, neighbours.F.col("vec_id") % 50 == 0, rule).collect()
    x, ids = np.array([v for _, v in rows[:3_200]], float), np.arange(3_200)
    asked = ids[ids % 50 == 0]
    true = neighbours.nearest(ids, x, asked, x[asked], 5)
    assert {r.query_id for r in got} == set(asked)
    assert len({(r.query_id, r.vec_id) for r in got} & set(zip(true.query_id, true.vec_id))) >= 0.9 * len(true)
    assert [r.vec_id for r in sorted(got, key=lambda r: r["rank"]) if r.query_id == 0] == [3_000, 3_001, 3_002, 3_003, 3_004]
    few = frame.where("vec_id < 3")
    assert neighbours.nearest_neighbours(few, neighbours.F.lit(True)).count() == 6
    assert neighbours.nearest_neighbours(frame.where("vec_id = 9000"), neighbours.F.lit(True)).count() == 0


def test_fuzzy_lookup():
    trie = FuzzyTrie(["rascal", "oaf"], ["blorp"])
    assert trie.find("rascal") == ("rascal", EXACT) and trie.find("oaf") == ("oaf", EXACT)
    assert all(trie.find(w) == ("rascal", FUZZY) for w in ("rascl", "rrascal", "rascak", "ascal", "rascals"))
    assert trie.find("blorpish") == ("blorp", STEM)
    assert all(trie.find(w) is None for w in ("", "ras", "oat", "rscl", "blor"))


def test_toxicity_learns_terms_and_context(spark, no_docs):
    # Insults and endings are made up for the test.
    rng = random.Random(4)
    plain = lambda: " ".join(rng.choice(["stone", "river", "cloud", "light", "green", "you"]) for _ in range(40))
    toxic = {i: i % 4 == 0 for i in range(800)}
    docs = [(i, f"{plain()} you {rng.choice(['grumbag', 'snorple' + rng.choice('abcdefg')])} {plain()}" if t else plain()) for i, t in toxic.items()]
    docs += [(900, "you grumbog " + plain()), (901, None), (None, "")]
    frame = spark.createDataFrame(docs, "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(t)) for i, t in toxic.items()] + [(None, 1), (5_000, None)], "doc_id long, toxic int")
    model = toxicity.train(frame, labels)
    assert model.words == ("grumbag",) and all(s.startswith("snor") for s in model.stems)
    scores = {r.doc.doc_id: r.score for r in toxicity.score_texts(frame, model, ["doc_id"]).collect()}
    assert len(scores) == 803 and all((scores[i] >= 0.5) == t for i, t in toxic.items())
    assert scores[901] < 0.5 and scores[None] < 0.5
    kept = toxicity.remove_toxic(frame, labels)
    assert kept.columns == frame.columns and kept.where("doc_id < 800").count() == 600
    assert toxicity.score_texts(no_docs, toxicity.train(no_docs, labels), ["doc_id"]).count() == 0
    said = toxicity.feature_function(("grumbag",), ())('he wrote "grumbag" there')
    assert said[0] < toxicity.feature_function(("grumbag",), ())("you grumbag there")[0]


def test_licenses(spark, odd_docs, no_docs):
    rows = [(1, "All RIGHTS, reserved. cc-by cc by; the General Public License"), (2, "all rights"),
            (3, "Licensed under the fine Apache License, Version 2.0."), (4, None)]
    got = {r.doc_id: r for r in licenses.find_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert tuple(got[1]) == (1, 11, 4, 0, 8, "cc-by,gpl,reserved", "cc-by,gpl,reserved", 1.0)
    assert tuple(got[2])[1:7] == (2, 0, None, None, "", "") and tuple(got[4])[1:3] == (0, 0)
    assert got[3].labels == "apache-2.0" and got[3].n_base == 0
    assert licenses.find_licenses(odd_docs).count() == len(ODD) and licenses.find_licenses(no_docs).count() == 0


def test_personal_data(spark, odd_docs, no_docs):
    # Addresses, numbers and names are made up for the test.
    text = "a@b.c_d@e.f 1.2.3.4.5.6.7.8 300.1.1.1: 4111 1111-1111 1111 \U0001F600 +49 (30) 123456-78 ."
    rows = [(1, text), *[(i, f"{'ab cd ef'[i % 3:]} {i} Zebulon writes from zeb@mail.example {i * 7}") for i in range(2, 8)], (9, None)]
    frame = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r.doc_id: r for r in privacy.find_personal_data(frame).collect()}
    base = "email:0:5,email:5:11,ip:12:19,ip:20:27,card:39:58,phone:61:79"
    assert tuple(got[1])[1:5] == (2, 2, 1, 1) and got[1].base_sha256 == hashlib.sha256(base.encode()).hexdigest()
    clean = {r.doc_id: r.text for r in privacy.remove_personal_data(frame).collect()}
    assert clean[1] == "[EMAIL][EMAIL] [IP].[IP] 300.1.1.1: [CARD] \U0001F600 [PHONE] ." and clean[9] is None
    assert "Zebulon" not in clean[4] and "[EMAIL]" in clean[4]
    assert privacy.remove_personal_data(odd_docs).columns == odd_docs.columns
    assert Counter((r.doc_id, r.text) for r in privacy.remove_personal_data(odd_docs).collect()) == Counter(ODD)
    assert privacy.find_personal_data(no_docs).count() == 0


def test_quality(spark, no_docs):
    rng = random.Random(5)
    word = lambda: "".join(rng.choice("abcdefgh") for _ in range(5))
    good = {i: i % 3 > 0 for i in range(900)}
    rows = [(i, " ".join(word() for _ in range(60)) if g else "buy now!! " * 30, "web", None) for i, g in good.items()]
    frame = spark.createDataFrame([*rows, (None, None, None, None)], "doc_id long, text string, source string, lang string")
    labels = spark.createDataFrame([(i, int(g)) for i, g in good.items() if i < 600], "doc_id long, quality int")
    got = quality.score_quality(frame, labels).collect()
    assert len(got) == 901 and all(r.predicted == good[r.doc_id] for r in got if r.doc_id is not None)
    assert quality.score_quality(no_docs, labels).count() == 0


def test_benchmark_copies(spark, odd_docs, no_docs):
    rng = random.Random(6)
    word = lambda: "".join(rng.choice("abcdefghijkl") for _ in range(4))
    items = {i: [word() for _ in range(20)] for i in range(10)}
    docs = {i: [word() for _ in range(100)] + [*items[i][:9], "changed", *items[i][10:]] + [word() for _ in range(50)] for i in range(10)}
    docs[50] = [word() for _ in range(200)]
    frame = spark.createDataFrame([(i, " ".join(w)) for i, w in docs.items()], "doc_id long, text string")
    benchmark = spark.createDataFrame([(i, " ".join(w)) for i, w in items.items()] + [(99, None), (98, "")], "item_id long, text string")
    got = decontamination.find_copies(frame, benchmark).collect()
    assert {(r.doc_id, r.item_id) for r in got} == {(i, i) for i in range(10)} and all(0.9 < r.score < 1 for r in got)
    assert [r.doc_id for r in decontamination.remove_contaminated(frame, benchmark).collect()] == [50]
    assert decontamination.find_copies(odd_docs, benchmark).count() == 0
    assert decontamination.find_copies(no_docs, benchmark).count() == 0
    assert decontamination.find_copies(frame, benchmark.where("item_id > 90")).count() == 0


def test_shards_grow_by_moving_only_into_the_new_one(spark, odd_docs, no_docs):
    frame = spark.range(5_000).selectExpr("id as doc_id", "repeat('x', id % 7) as text").union(odd_docs.select("doc_id", "text"))
    got = sharding.assign_shards(frame.repartition(5), 8).collect()
    assert len(got) == 5_000 + len(ODD)
    assert all(r.grown_shard in (r.shard, 8) for r in got) and 0.08 < np.mean([r.grown_shard == 8 for r in got]) < 0.15
    for shard in range(8):
        slots = sorted(r.slot for r in got if r.shard == shard)
        assert slots == list(range(len(slots))) and len(slots) > 500
    assert {(r["size"], r.text_crc32) for r in got if r.doc_id == 6} >= {(len(ODD[7][1].encode()) + 1, zlib.crc32(ODD[7][1].encode()))}
    assert sharding.assign_shards(no_docs).count() == 0


def test_near_duplicates_equal_all_pairs(spark, odd_docs, no_docs):
    rng = random.Random(7)
    texts = []
    for group in range(40):
        base = [str(rng.randint(0, 500)) for _ in range(rng.choice([3, 8, 60, 300]))]
        for _ in range(rng.choice([1, 2, 12])):
            texts.append(" ".join(w if rng.random() > 0.01 else "new" for w in base))
    sets = []
    for t in texts:
        w = re.findall(r"[^\x20\x09-\x0D]+", t.lower())
        sets.append({tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))})
    low = list(range(len(texts)))
    for _ in texts:
        for i, a in enumerate(sets):
            for j in range(i):
                if low[i] != low[j] and 100 * len(a & sets[j]) >= 85 * len(a | sets[j]):
                    low[i] = low[j] = min(low[i], low[j])
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r for r in near_duplicates.similar_groups(frame).collect()}
    assert [got[i].component_id for i in range(len(texts))] == low
    assert [got[i].n_shingles for i in range(len(texts))] == [len(s) for s in sets]
    assert near_duplicates.remove_near_duplicates(frame).count() == len(set(low))
    rest = near_duplicates.remove_near_duplicates(odd_docs)
    assert sorted(r.doc_id or 0 for r in rest.collect()) == [0, 1, 2, 3, 4, 6, 7] and rest.columns == odd_docs.columns
    assert near_duplicates.similar_groups(no_docs).count() == 0


def test_copies_of_one_text_are_linked_through_it(spark):
    # Every copy has three other words changed: 0.90 similar to the original, 0.82 to most other copies.
    rng = random.Random(8)
    original = [f"w{i}" for i in range(300)]
    texts = {}
    for i in range(700):
        places = {rng.randrange(k, k + 90) for k in (5, 105, 205)} if i != 350 else set()
        texts[i] = " ".join(f"new{i}" if k in places else w for k, w in enumerate(original))
    frame = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    assert {r.component_id for r in near_duplicates.similar_groups(frame).collect()} == {0}

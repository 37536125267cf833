"""Importance resampling against a plain version, and span checksums against zlib."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import numpy as np

from tradeflow.llm import crc, resampling


def test_span_checksums_equal_zlib():
    rng = random.Random(1)
    words = [rng.randbytes(n) for n in [1, 2, 3, 4, 5, 127, 128, 129, 1, 255, 256, 257, 5_000, 1, 1, 100_001, *range(1, 90)]]
    single, pair = crc.word_checksums(np.frombuffer(b"".join(words), "u1"), np.array([len(w) for w in words]))
    assert single.tolist() == [zlib.crc32(w) for w in words]
    assert pair.tolist() == [zlib.crc32(a + b" " + b) for a, b in zip(words, words[1:])]


def features(text, buckets):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return len(words), [zlib.crc32(f.encode()) % buckets for f in words + [f"{a} {b}" for a, b in zip(words, words[1:])]]


def plain_resampling(docs, target, percent, seed, buckets, min_words):
    s, t = (Counter(b for text in texts for b in features(text, buckets)[1]) for texts in ([d[1] for d in docs], target))
    gain = [math.floor(1000 * math.log((t[b] + 1) * (s.total() + buckets) / ((s[b] + 1) * (t.total() + buckets)))) for b in range(buckets)]
    rows = []
    for i, text in docs:
        n, found = features(text, buckets)
        weight = sum(gain[b] for b in found) // len(found) if found else 0
        h = int(hashlib.sha256(f"{seed}:{'' if i is None else i}".encode()).hexdigest()[:8], 16)
        rows.append((i, n, len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))))
    able = sorted((r for r in rows if r[1] >= min_words), key=lambda r: (-r[4], r[0] is None, r[0] or 0))
    drawn = able[:len(able) * percent // 100]
    return Counter([(*r, k + 1) for k, r in enumerate(drawn)] + [(*r, None) for r in able[len(drawn):]]
                   + [(*r, None) for r in rows if r[1] < min_words])


def test_resampling_equals_a_plain_version(spark):
    rng = random.Random(3)
    parts = ["the", "Of", "é", "Ünder", "9", "-", "\n", "x" * 200, "zebra", "ÀB", "\U0001F600", "a_b", "\x7f"]
    docs = [(i, " ".join(rng.choices(parts, k=rng.randint(0, 40)))) for i in range(300)]
    docs += [(300, None), (301, ""), (302, "end"), (303, "start"), (303, "start"), (None, "zebra " * 30), (304, "zebra crossing " * 40_000)]
    target = ["the zebra", None, "", "Zebra under the 9"]
    made = resampling.resample(spark.createDataFrame([(*d, "x") for d in docs], "doc_id long, text string, rank string").repartition(5),
                               spark.createDataFrame([(t, 1.0) for t in target], "text string, weight double"),
                               percent=30, seed=5, buckets=101, min_words=4)
    assert Counter(map(tuple, made.collect())) == plain_resampling(docs, target, 30, 5, 101, 4)


def test_resampling_of_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    some = spark.createDataFrame([(1, "a b c")], "doc_id long, text string")
    assert resampling.resample(none, some).count() == 0
    assert [tuple(r) for r in resampling.resample(some, none, percent=100, min_words=3).select("doc_id", "rank").collect()] == [(1, 1)]
    assert resampling.draw(some, none, percent=100).count() == 0

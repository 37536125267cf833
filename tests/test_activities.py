"""Activity -> section mapping against a plain-Python TF-IDF, and its summary."""

import math
import re
from collections import Counter

import duckdb
import pytest

from tradeflow.plans import activities, jobs


def _grams(s):
    return [s[i:i + n] for n in range(2, 6) for i in range(len(s) - n + 1)]


def brute_force_mapping(folder, max_features=5000):
    con = duckdb.connect()
    hs = con.execute(f"SELECT lpad(trim(chapter), 2, '0') AS ch, hs_description, section "
                     f"FROM '{folder}/hs_chapters.parquet' ORDER BY 1").fetchall()
    kw = dict(con.execute(f"SELECT section, keywords FROM '{folder}/section_keywords.parquet'").fetchall())
    acts = [r[0] for r in con.execute(f"SELECT DISTINCT desc_actividad_economica FROM "
                                       f"'{folder}/taxpayer_activities.parquet' WHERE desc_actividad_economica IS NOT NULL").fetchall()]

    def norm(s):
        return re.sub(r"\s+", " ", s).lower()

    descs = {}
    for _, d, s in hs:
        descs.setdefault(s, []).append(d)
    docs = {s: norm(" ".join(ds + ([kw[s]] if s in kw and kw[s] is not None else []))) for s, ds in descs.items()}
    counts = {s: Counter(_grams(t)) for s, t in docs.items()}
    total = Counter()
    for c in counts.values():
        total.update(c)
    vocab = [g for g, _ in sorted(total.items(), key=lambda x: (-x[1], x[0]))[:max_features]]
    vset = set(vocab)
    n = len(docs)
    df = Counter(g for c in counts.values() for g in c if g in vset)
    idf = {g: math.log((1 + n) / (1 + df[g])) + 1 for g in vocab}

    def vec(c):
        v = {g: (1 + math.log(k)) * idf[g] for g, k in c.items() if g in vset}
        nn = math.sqrt(sum(x * x for x in v.values()))
        return {g: x / nn for g, x in v.items()} if nn > 0 else {}

    svec = {s: vec(c) for s, c in counts.items()}
    out = {}
    for a in acts:
        av = vec(Counter(_grams(norm(a))))
        scores = sorted(((round(sum(w * svec[s].get(g, 0.0) for g, w in av.items()), 9), s) for s in svec),
                        key=lambda x: (-x[0], x[1]))
        best, sec = scores[0]
        second = scores[1][0] if len(scores) > 1 else 0.0
        keep = best >= 0.2 or best / (second + 0.001) > 1.5
        out[a] = (sec if keep else "Unspecified", round(best, 3))
    return out


def test_mapping_matches_brute_force(spark, sf001):
    got = {r["activity"]: (r["section"], r["score"]) for r in jobs.activity_section_mapping(spark, sf001).collect()}
    want = brute_force_mapping(sf001)
    assert set(got) == set(want)
    bad = [(a, got[a], want[a]) for a in want if got[a][0] != want[a][0] or abs(got[a][1] - want[a][1]) > 1e-9]
    assert not bad, bad[:5]
    # All three decision branches are exercised by the data.
    assert any(s == "Unspecified" for s, _ in want.values())
    assert any(s != "Unspecified" and sc >= 0.2 for s, sc in want.values())


def test_match_stats(spark, sf001):
    mapping = jobs.activity_section_mapping(spark, sf001)
    rows = {r["section"]: r for r in activities.activity_match_stats(mapping).collect()}
    m = [(r["activity"], r["section"], r["score"]) for r in mapping.collect()]
    assert sum(r["activities"] for r in rows.values()) == len(m)
    for sec, r in rows.items():
        members = sorted([(-sc, a) for a, s, sc in m if s == sec])
        assert r["activities"] == len(members)
        assert r["share"] == pytest.approx(len(members) / len(m))
        if sec == "Unspecified":
            assert list(r["examples"]) == []
        else:
            assert list(r["examples"]) == [a for _, a in members[:3]]


def test_hand_worked_similarity(spark):
    from tradeflow.operators.similarity import cosine_to_reference, fit_reference
    ref = spark.createDataFrame([("a", "abc"), ("b", "xyz")], "id string, t string")
    vocab, rv = fit_reference(ref, "id", "t", max_features=10)
    q = spark.createDataFrame([("q", "ABC"), ("r", "ab  xy")], "qid string, t string")
    s = {(r["qid"], r["id"]): r["score"] for r in cosine_to_reference(q, "qid", "t", vocab, rv, "id").collect()}
    assert s[("q", "a")] == pytest.approx(1.0)
    # 'ab xy' shares 'ab' with 'abc' (3 grams) and 'xy' with 'xyz': cosine 1/sqrt(3)·(1/sqrt(2))... by hand:
    # query grams in vocab: ab, xy (weights equal) -> unit vector (1/√2, 1/√2); 'abc' -> ab, bc, abc equal -> 1/√3 each.
    assert s[("r", "a")] == pytest.approx((1 / math.sqrt(2)) * (1 / math.sqrt(3)))

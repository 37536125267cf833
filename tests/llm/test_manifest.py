"""The Merkle manifest against a plain recursive version."""

import re
import zlib
from collections import defaultdict
from hashlib import sha256

from tradeflow.llm import manifest

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string, leaf string, tree int"


def h(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def leaf_hash(row):
    return h(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in row])


def tree(nodes):
    """The root over (hash, members) nodes; every member's list of (left, right) grows on the way."""
    while len(nodes) > 1:
        runs = [nodes[i:i + 16] for i in range(0, len(nodes), 16)]
        for run in runs:
            for i, (_, members) in enumerate(run):
                for m in members:
                    m["path"].append(("".join(x for x, _ in run[:i]), "".join(x for x, _ in run[i + 1:])))
        nodes = [(h(*[x for x, _ in run]), [m for _, ms in run for m in ms]) for run in runs]
    return nodes[0]


def plain_manifest(docs):
    by_source = defaultdict(list)
    for d in docs:
        by_source[d[1]].append({"row": d, "leaf": leaf_hash(d), "path": []})
    tops = []
    for s in sorted(by_source, key=lambda s: (s is not None, (s or "").encode())):
        leaves = sorted(by_source[s], key=lambda m: (m["row"][0] is not None, m["row"][0] or 0, m["leaf"]))
        tops.append(tree([(m["leaf"], [m]) for m in leaves]))
        for m in leaves:
            m["subroot"] = tops[-1][0]
    root, members = tree(tops)
    out = []
    for m in members:
        i, *others, text = m["row"]
        folded = m["leaf"]
        if zlib.crc32(str("" if i is None else i).encode()) % 5 == 0:
            folded = leaf_hash((i, *others, text and re.sub("[A-Z]", lambda c: c[0].lower(), text)))
        for left, right in m["path"]:
            folded = h(left, folded, right)
        out.append((i, m["leaf"], m["subroot"], root, h(*[x for p in m["path"] for x in p]), folded, folded == root))
    return out


def run(spark, docs):
    df = spark.createDataFrame([(*d, "x", 1) for d in docs], SCHEMA).repartition(4)
    return sorted(map(tuple, manifest.check_tampering(df).collect()), key=str)


def test_manifest_equals_a_plain_version(spark):
    sizes = {None: 17, "": 1, "web": 1_500, "Zeta": 16, "news": 257, "émile": 2, "b": 15}
    sizes |= {f"s{k}": 1 + k % 3 for k in range(30)}
    docs, n = [], 0
    for source, size in sizes.items():
        for _ in range(size):
            n += 1
            docs.append((n * 7919 % 10_007, source, None if n % 11 == 0 else "es", n, None if n % 13 == 0 else f"Text {n} É" if n % 3 else f"text {n}"))
    docs += [docs[0], docs[0], (None, "web", None, None, None), (5, "web", "", -1, "A" * 300_000)]
    made = run(spark, docs)
    assert made == sorted(plain_manifest(docs), key=str)
    assert {r[-1] for r in made} == {True, False}


def test_manifest_of_few_documents(spark):
    for docs in ([], [(1, "a", "en", 1, "X")], [(1, "a", "en", 1, "X"), (2, "b", "en", 1, "X")], [(i, None, "en", 1, "X") for i in range(16)]):
        assert run(spark, docs) == (sorted(plain_manifest(docs), key=str) if docs else [])

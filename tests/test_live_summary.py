"""The live trade summary: hand-worked deliveries, and a full recount after every batch of a stream."""

import datetime as dt
import itertools
import random
import tempfile

import pytest

from tradeflow.schema import RAW_LINES_SCHEMA
from tradeflow.streaming.file_load import start_load
from tradeflow.streaming.live_summary import read_summary, update_summary


@pytest.fixture(scope="module")
def hs(spark):
    return spark.createDataFrame([("01", "CHAPTER 01", "Animals"), ("84", "CHAPTER 84", "Machines")],
                                 "chapter string, hs_description string, section string")


def raw(spark, rows):
    """rows: (file, second, DD, tariff code, country, CIF, quantity) -> raw lines."""
    names = ["src_file", "src_mtime", "DD", "ARANC_NAC", "PA_ORIG", "CIF_ITEM", "CANT_MERC"]
    out = []
    for r in rows:
        given = dict(zip(names, (r[0], dt.datetime(2024, 1, 1) + dt.timedelta(seconds=r[1]), *r[2:])), NUMENCRIPTADO="n")
        out.append(tuple(given.get(f.name) for f in RAW_LINES_SCHEMA.fields))
    return spark.createDataFrame(out, RAW_LINES_SCHEMA)


def state(spark, path):
    return {tuple(r)[:3]: tuple(r)[3:] for r in read_summary(spark, path).collect()}


A = [("A.txt", 1, "05012024", "01010000", "CL", "10,5", "2"), ("A.txt", 1, "05012024", "01010000", "CL", "10,5", "2"),
     ("A.txt", 1, "06012024", "84010000", None, "NA", "1"), ("A.txt", 1, None, "99010000", "AR", "7", None)]
B = [("B.txt", 2, "05012024", "84010000", "CL", "100", None), ("B.txt", 2, "31022024", None, "CL", "3", "3")]
A_AGAIN = [("A.txt", 3, "06012024", "84010000", None, "4", "1")]          # a correction without undated lines


def test_corrections_by_hand(spark, hs):
    path = tempfile.mkdtemp(prefix="tradeflow-live-") + "/s"
    update_summary(raw(spark, A), hs, path)
    first = {("2024-01", "Animals", "CL"): (2, 21.0, 4.0), ("2024-01", "Machines", None): (1, None, 1.0), (None, None, "AR"): (1, 7.0, None)}
    assert state(spark, path) == first
    update_summary(raw(spark, A), hs, path)                              # the same delivery once more
    assert state(spark, path) == first
    update_summary(raw(spark, B), hs, path)
    assert state(spark, path) == {("2024-01", "Machines", "CL"): (1, 100.0, None), ("2024-01", "Machines", None): (1, None, 1.0),
                                  (None, None, "AR"): (1, 7.0, None), (None, None, "CL"): (1, 3.0, 3.0)}
    last = {("2024-01", "Machines", "CL"): (1, 100.0, None), ("2024-01", "Machines", None): (1, 4.0, 1.0), (None, None, "CL"): (1, 3.0, 3.0)}
    update_summary(raw(spark, A_AGAIN), hs, path)
    assert state(spark, path) == last
    for order in ([A_AGAIN, B, A], [B + A_AGAIN, A]):                    # deliveries may arrive late or together
        other = tempfile.mkdtemp(prefix="tradeflow-live-") + "/s"
        for batch in order:
            update_summary(raw(spark, batch), hs, other)
        assert state(spark, other) == last


def recount(rows):
    """The summary counted anew from all lines delivered so far."""
    dates, files = {}, {}
    for r in rows:
        files[r[0]] = max(files.get(r[0], 0), r[1])
        if r[2]:
            dates[r[2]] = max(dates.get(r[2], (0, "")), (r[1], r[0]))
    kept = [r for r in rows if (r[1] == files[r[0]] if r[2] is None else dates[r[2]] == (r[1], r[0]))]
    out = {}
    for key, group in itertools.groupby(sorted(kept, key=lambda r: str(key_of(r))), key_of):
        group = list(group)
        out[key] = (len(group), *[sum(float(r[i]) for r in group if r[i]) if any(r[i] for r in group) else None for i in (5, 6)])
    return out


def key_of(r):
    return (r[2] and f"{r[2][4:]}-{r[2][2:4]}", {"01": "Animals", "84": "Machines"}.get((r[3] or "")[:2]), r[4])


def test_stream_equals_a_recount_after_every_stop(spark, hs):
    rng = random.Random(4)
    work = tempfile.mkdtemp(prefix="tradeflow-live-stream-")
    rows = []
    raw(spark, A).limit(0).write.parquet(f"{work}/in")
    source = spark.readStream.schema(RAW_LINES_SCHEMA).option("maxFilesPerTrigger", 1).parquet(f"{work}/in")
    for second in range(1, 7):
        name = f"{rng.choice('AB')}.txt"
        batch = [(name, second, rng.choice([None, "01012024", "02012024", "01022024"]), rng.choice([None, "0101", "8401", "9901"]),
                  rng.choice(["CL", None]), rng.choice([None, "1", "2"]), rng.choice([None, "5"])) for _ in range(rng.randint(1, 12))]
        rows += batch
        raw(spark, batch).coalesce(1).write.mode("append").parquet(f"{work}/in")
        start_load(source, f"{work}/checkpoint", lambda b: update_summary(b, hs, f"{work}/s")).awaitTermination()
        assert state(spark, f"{work}/s") == recount(rows)
    start_load(source, f"{work}/replayed", lambda b: update_summary(b, hs, f"{work}/s")).awaitTermination()
    assert state(spark, f"{work}/s") == recount(rows)

"""Histograms, box summaries and quantiles: reference SQL and brute-force checks."""

import numpy as np
import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from compare import assert_same, duck
from tradeflow.operators.quantiles import exact_quantiles
from tradeflow.plans import distributions, jobs

CASES = [
    (jobs.price_histogram, distributions.PRICE_HISTOGRAM_SQL),
    (jobs.price_histogram_full, distributions.PRICE_HISTOGRAM_FULL_SQL),
    (jobs.price_box_origin, distributions.PRICE_BOX_ORIGIN_SQL),
    (jobs.price_box_origin_full, distributions.PRICE_BOX_ORIGIN_FULL_SQL),
    (jobs.dispatch_days, distributions.DISPATCH_DAYS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_report_matches_reference_sql(spark, data_root_dir, job, sql, which):
    folder = str(data_root_dir / which)
    assert_same(job(spark, folder), duck(folder, sql))


def _interp(sorted_vals, q):
    pos = (len(sorted_vals) - 1) * q
    lo, hi = int(np.floor(pos)), int(np.ceil(pos))
    return sorted_vals[lo] + (sorted_vals[hi] - sorted_vals[lo]) * (pos - lo)


def test_exact_quantiles_match_brute_force_on_skewed_groups(spark):
    rng = np.random.default_rng(7)
    # One hot group with most rows, small groups, ties, a single-row group and a null value.
    rows = [("hot", float(v)) for v in rng.integers(0, 500, 30000)]
    rows += [("small", float(v)) for v in rng.normal(size=37)]
    rows += [("one", 5.0), ("ties", 2.0), ("ties", 2.0), ("ties", 3.0), ("hot", None)]
    df = spark.createDataFrame(rows, "g string, x double")
    qs = [0.0, 0.01, 0.25, 0.5, 0.75, 0.99, 1.0]
    got = {r["g"]: r for r in exact_quantiles(df, "x", qs, keys=["g"], accuracy=100).collect()}
    for g in ("hot", "small", "one", "ties"):
        vals = sorted(v for k, v in rows if k == g and v is not None)
        for i, q in enumerate(qs):
            assert got[g][f"q{i}"] == pytest.approx(_interp(vals, q), abs=1e-9), (g, q)


def test_exact_quantiles_with_a_spike_of_one_value(spark):
    rng = np.random.default_rng(11)
    # A third of the hot group is one value, the rest continuous, with negatives and a far outlier.
    vals = [41.5] * 4000 + [float(v) for v in rng.normal(40, 5, 8000)] + [-3.0, 1e9]
    rows = [("hot", v) for v in vals] + [("few", 1.0), ("few", 9.0)]
    df = spark.createDataFrame(rows, "g string, x double")
    qs = [0.0, 0.2, 0.5, 0.6666, 0.9, 0.999, 1.0]
    for slice_min_rows in (None, 0):  # default (hot group unsliced at this size) and always sliced
        got = {r["g"]: r for r in exact_quantiles(df, "x", qs, keys=["g"], accuracy=200,
                                                  slice_min_rows=slice_min_rows).collect()}
        for g in ("hot", "few"):
            s = sorted(v for k, v in rows if k == g)
            for i, q in enumerate(qs):
                assert got[g][f"q{i}"] == pytest.approx(_interp(s, q), abs=1e-9), (g, q, slice_min_rows)


def test_exact_quantiles_without_groups(spark):
    vals = [float(v) for v in range(1, 1001)] + [7.0] * 50
    df = spark.createDataFrame([(v,) for v in vals], "x double")
    r = exact_quantiles(df, "x", [0.5, 0.99], accuracy=50).collect()[0]
    s = sorted(vals)
    assert r["q0"] == pytest.approx(_interp(s, 0.5))
    assert r["q1"] == pytest.approx(_interp(s, 0.99))


def test_unit_price_quantiles_within_one_percent_rank(spark, sf001):
    approx = jobs.unit_price_quantiles_approx(spark, sf001).collect()
    exact = duck(sf001, distributions.L_CTE + """, P AS (SELECT PA_ORIG, CIF_ITEM / CANT_MERC AS price FROM L
      WHERE CIF_ITEM > 0 AND CANT_MERC > 0 AND PA_ORIG IS NOT NULL)
      SELECT coalesce(d.gloss, trim(P.PA_ORIG)) AS label, list(price ORDER BY price) AS prices FROM P
      LEFT JOIN (SELECT trim(code) AS code, gloss, row_number() OVER (PARTITION BY trim(code) ORDER BY sheet_row DESC) rn
                 FROM code_glosses WHERE dict_name = 'PAIS' AND origin = 'book') d ON d.code = trim(P.PA_ORIG) AND d.rn = 1
      GROUP BY 1""")
    by_label = {r["label"]: np.array(r["prices"]) for _, r in exact.iterrows()}
    assert len(approx) == len(by_label)
    for r in approx:
        vals = by_label[r["label"]]
        n = len(vals)
        assert r["n"] == n
        got = [r[c] for c in ("p01", "p25", "p50", "p75", "p99")]
        assert got == sorted(got)
        for q, v in zip((0.01, 0.25, 0.5, 0.75, 0.99), got):
            lo = np.searchsorted(vals, v, side="left")
            hi = np.searchsorted(vals, v, side="right")
            assert hi > lo, "returned value is not a price of the label"
            assert lo - 0.01 * n - 1 <= q * n <= hi + 0.01 * n + 1


_values = st.one_of(st.none(), st.integers(-5, 5).map(float),
                    st.floats(-1e6, 1e6, allow_nan=False, allow_infinity=False))


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=st.lists(st.tuples(st.sampled_from(["a", "b", "c"]), _values), min_size=1, max_size=400),
       qs=st.lists(st.floats(0.0, 1.0), min_size=1, max_size=4),
       slice_min_rows=st.sampled_from([None, 0, 50]))
def test_exact_quantiles_property(spark, rows, qs, slice_min_rows):
    # Few distinct keys, heavy ties and nulls, with a small sketch so that brackets
    # are narrow, get sliced, and sometimes widen to the whole group.
    df = spark.createDataFrame(rows, "g string, x double")
    got = {r["g"]: r for r in exact_quantiles(df, "x", qs, keys=["g"], accuracy=20,
                                              slice_min_rows=slice_min_rows).collect()}
    groups = {g for g, v in rows if v is not None}
    assert set(got) == groups
    for g in groups:
        vals = sorted(v for k, v in rows if k == g and v is not None)
        for i, q in enumerate(qs):
            assert got[g][f"q{i}"] == pytest.approx(_interp(vals, q), rel=1e-9, abs=1e-9), (g, q)

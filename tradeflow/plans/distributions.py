"""Distribution reports: unit-price histograms and box summaries, dispatch days, approximate percentiles.

Exact quantiles go through ``operators.quantiles.exact_quantiles`` (sketch
bracket + local rank), never through a one-task sort of all prices; the
``_full`` variants therefore run over every priced line at any scale.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradeflow.functions import parse_ddmmyyyy, ratio
from tradeflow.operators.decode import decode
from tradeflow.operators.quantiles import equal_width_histogram, exact_quantiles
from tradeflow.operators.topk import text_rank, top_rows
from tradeflow.plans.sql import L_CTE, WITH_DIMS, dict_join, label
from tradeflow.session import keep_small, materialize, stage

BINS = 50


def _positive_prices(decl: DataFrame) -> DataFrame:
    rows = decl.where((F.col("CIF_ITEM") > 0) & (F.col("CANT_MERC") > 0))
    return rows.select("PA_ORIG", ratio(F.col("CIF_ITEM"), F.col("CANT_MERC")).alias("price")) \
        .where(F.col("price").isNotNull())


def _below_p99(prices: DataFrame, bounded: bool = False) -> DataFrame:
    """Prices strictly below their exact 0.99-quantile (one aggregate row, applied as a literal).

    ``bounded``: the input is a top-k (at most k rows), so Spark's exact
    ``percentile`` aggregate (all values in one buffer) is used directly;
    otherwise the skew-safe ``exact_quantiles``.
    """
    if bounded:
        p99 = prices.agg(F.percentile("price", 0.99).alias("p99")).first()
    else:
        p99 = exact_quantiles(prices, "price", [0.99], names=["p99"]).first()
    if p99 is None or p99["p99"] is None:
        return prices.where(F.lit(False))
    return prices.where(F.col("price") < F.lit(p99["p99"]))


def price_histogram(decl: DataFrame, top: int | None = 5000, bins: int = BINS) -> DataFrame:
    """Histogram of unit prices (CIF > 0 and quantity > 0) strictly below their 0.99-quantile.

    ``top``: only the ``top`` highest prices enter (the summary tab's view);
    ``None`` uses every price.
    """
    prices = _positive_prices(decl)
    if top:
        # At most ``top`` rows: kept once so the later passes do not redo the scan.
        prices = materialize(top_rows(prices, [F.desc("price")], top, [-F.col("price")]))
    else:
        prices = stage(prices, "priced_lines")
    return equal_width_histogram(_below_p99(prices, bounded=bool(top)), "price", bins)


def _hist_sql(src: str) -> str:
    return f""", K AS (SELECT price FROM ({src}) s WHERE price < (SELECT quantile_cont(price, 0.99) FROM ({src}) s2)),
S AS (SELECT min(price) AS lo, max(price) AS hi, (max(price) - min(price)) / {BINS} AS w FROM K),
B AS (SELECT CASE WHEN S.hi = S.lo THEN 1 ELSE least({BINS}, 1 + floor((price - S.lo) / S.w))::INTEGER END AS bin
      FROM K, S)
SELECT B.bin, S.lo + (B.bin - 1) * S.w AS bin_lo, S.lo + B.bin * S.w AS bin_hi, count(*) AS n FROM B, S
GROUP BY B.bin, S.lo, S.w"""


_PRICES_SQL = "SELECT CIF_ITEM / CANT_MERC AS price, PA_ORIG FROM L WHERE CIF_ITEM > 0 AND CANT_MERC > 0"
PRICE_HISTOGRAM_SQL = L_CTE + _hist_sql(f"SELECT * FROM ({_PRICES_SQL}) p ORDER BY price DESC LIMIT 5000")
PRICE_HISTOGRAM_FULL_SQL = L_CTE + _hist_sql(_PRICES_SQL)


def price_box_origin(decl: DataFrame, dictionary: DataFrame, top_prices: int | None = 10000,
                     top_labels: int = 15) -> DataFrame:
    """Box summary of unit prices (CIF > 0) for the origin labels with most kept prices.

    price = CIF / quantity (null for a 0 or null quantity; a negative quantity
    gives a negative price).  ``top_prices``: only the highest prices enter (ties
    at the cut by origin code); ``None`` uses all.  Prices at or above their
    0.99-quantile are dropped; codes sharing a gloss merge into one label.
    """
    rows = decl.where(F.col("CIF_ITEM") > 0).select(
        "PA_ORIG", ratio(F.col("CIF_ITEM"), F.col("CANT_MERC")).alias("price")).where(F.col("price").isNotNull())
    if top_prices:
        rows = materialize(top_rows(rows, [F.desc("price"), F.asc_nulls_last("PA_ORIG")], top_prices,
                                    [-F.col("price"), text_rank(F.col("PA_ORIG"))]))
    else:
        rows = stage(rows, "priced_lines")
    kept = _below_p99(rows, bounded=bool(top_prices)).where(F.col("PA_ORIG").isNotNull())
    # Decode each kept row with a broadcast join (map side), so codes sharing a gloss merge.
    labelled = decode(kept, "PA_ORIG", dictionary, "PAIS").select("label", "price")
    labels = labelled.groupBy("label").agg(F.count("*").alias("n")).orderBy(F.desc("n"), "label").limit(top_labels)
    # The label list is computed once, not again in every pass over ``chosen``.
    labels = keep_small(labels.select("label"), top_labels)
    chosen = labelled.join(F.broadcast(labels), "label", "left_semi")  # <= top_labels rows
    if top_prices:
        # At most ``top_prices`` rows in all: Spark's exact percentile per label is bounded too.
        q = chosen.groupBy("label").agg(
            F.count("*").alias("n"), F.min("price").alias("min"), F.max("price").alias("max"),
            F.percentile("price", [0.25, 0.5, 0.75]).alias("_q")).select(
            "label", "n", "min", "max", F.col("_q")[0].alias("q1"), F.col("_q")[1].alias("median"),
            F.col("_q")[2].alias("q3"))
    else:
        q = exact_quantiles(chosen, "price", [0.25, 0.5, 0.75], keys=["label"], names=["q1", "median", "q3"],
                            max_groups=top_labels, with_stats=True)
    return q.select("label", "n", F.col("min").alias("p_min"), "q1", "median", "q3", F.col("max").alias("p_max"))


def _box_sql(limit: str) -> str:
    return WITH_DIMS + f""", P AS (SELECT PA_ORIG, CIF_ITEM / CANT_MERC AS price FROM L
  WHERE CIF_ITEM > 0 AND CANT_MERC IS NOT NULL AND CANT_MERC <> 0 {limit}),
K AS (SELECT * FROM P WHERE price < (SELECT quantile_cont(price, 0.99) FROM P) AND PA_ORIG IS NOT NULL),
LB AS (SELECT {label('d', 'K.PA_ORIG')} AS label, K.price FROM K {dict_join('d', 'PAIS', 'K.PA_ORIG')}),
T AS (SELECT label FROM LB GROUP BY 1 ORDER BY count(*) DESC, label COLLATE "C" LIMIT 15)
SELECT label, count(*) AS n, min(price) AS p_min, quantile_cont(price, 0.25) AS q1, quantile_cont(price, 0.5) AS median,
  quantile_cont(price, 0.75) AS q3, max(price) AS p_max FROM LB WHERE label IN (SELECT label FROM T) GROUP BY 1"""


PRICE_BOX_ORIGIN_SQL = _box_sql("ORDER BY price DESC, PA_ORIG ASC NULLS LAST LIMIT 10000")
PRICE_BOX_ORIGIN_FULL_SQL = _box_sql("")


def dispatch_days(decl: DataFrame, bins: int = BINS) -> DataFrame:
    """Histogram of days from acceptance (FECACEP) to storage (FEC_ALMAC), kept between 0 and 364."""
    days = F.datediff(parse_ddmmyyyy(F.col("FEC_ALMAC")), parse_ddmmyyyy(F.col("FECACEP")))
    d = decl.select(days.alias("days")).where(F.col("days").between(0, 364)).groupBy("days").agg(F.count("*").alias("lines"))
    return equal_width_histogram(keep_small(d, 365), "days", bins, times="lines")


DISPATCH_DAYS_SQL = L_CTE + f""", K AS (SELECT (TRY_STRPTIME(FEC_ALMAC, '%d%m%Y')::DATE - TRY_STRPTIME(FECACEP, '%d%m%Y')::DATE) AS price
  FROM L WHERE regexp_full_match(FEC_ALMAC, '[0-9]{{8}}') AND regexp_full_match(FECACEP, '[0-9]{{8}}')),
K2 AS (SELECT price FROM K WHERE price BETWEEN 0 AND 364),
S AS (SELECT min(price) AS lo, max(price) AS hi, (max(price) - min(price)) / {BINS} AS w FROM K2),
B AS (SELECT CASE WHEN S.hi = S.lo THEN 1 ELSE least({BINS}, 1 + floor((price - S.lo) / S.w))::INTEGER END AS bin FROM K2, S)
SELECT B.bin, S.lo + (B.bin - 1) * S.w AS bin_lo, S.lo + B.bin * S.w AS bin_hi, count(*) AS n FROM B, S
GROUP BY B.bin, S.lo, S.w"""


def unit_price_quantiles_approx(decl: DataFrame, dictionary: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate unit-price percentiles (1, 25, 50, 75, 99) per origin label, with the exact count.

    ``percentile_approx`` keeps a mergeable sketch per group, so a hot country
    costs no more memory than a small one; rank error is at most n/accuracy.
    """
    prices = _positive_prices(decl).where(F.col("PA_ORIG").isNotNull())
    labelled = decode(prices, "PA_ORIG", dictionary, "PAIS")  # broadcast dictionary join, map side
    qs = [0.01, 0.25, 0.5, 0.75, 0.99]
    a = labelled.groupBy("label").agg(F.count("*").alias("n"),
                                      F.percentile_approx("price", qs, accuracy).alias("_q"))
    return a.select("label", "n", *[F.col("_q")[i].alias(n) for i, n in enumerate(["p01", "p25", "p50", "p75", "p99"])])

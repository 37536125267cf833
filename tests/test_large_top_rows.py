"""Large ordered limits through a cut, the registry's search index, and exact accent folding."""

import tempfile
import unicodedata

import pytest
from pyspark.sql import functions as F

from tradeflow.functions import match_key, strip_accents
from tradeflow.operators.topk import NULLS_LAST, cut_rows, text_rank, top_rows
from tradeflow.plans import importers
from tradeflow.sources.tables import TableFolder


@pytest.fixture(scope="module")
def many(spark):
    """60,000 rows over 64 partitions: a third of them share one day, and some have none."""
    i = F.col("id")
    day = F.when(i % 3 == 0, 5).when(i % 50 == 1, None).otherwise(i * 7919 % 1000)
    return spark.range(0, 60_000, 1, 64).select(day.alias("day"), F.when(i % 11 != 0, F.concat(F.lit("né"), (i * 7907 % 60_000).cast("string"))).alias("name"), i)


@pytest.mark.parametrize("k", [1, 150, 700, 25_000, 59_990, 70_000])
def test_top_rows_equal_a_plain_sort(many, k):
    order = [F.asc_nulls_last("day"), F.asc_nulls_last("name"), F.desc("id")]
    ranks = [F.coalesce("day", F.lit(NULLS_LAST)), text_rank(F.col("name"))]
    assert top_rows(many, order, k, ranks, enough=50).collect() == many.orderBy(*order).limit(k).collect()
    kept = cut_rows(many, k, ranks, enough=50)
    # Only about k rows are left to sort, however many partitions and equal days there are; nulls of the name tie.
    assert kept.count() <= max(4 * k, 60_000 // 3 // 11 + 4 * k)
    assert kept.rdd.getNumPartitions() == 64


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_indexed_search_equals_a_full_scan(spark, data_root_dir, which):
    registry = TableFolder(spark, str(data_root_dir / which)).registry
    path = tempfile.mkdtemp(prefix="tradeflow-index-") + "/grams"
    importers.write_search_index(registry, path)
    name = registry.where("razon_social is not null").first()["razon_social"].strip()
    for term in ["0012", " 60 ", name[:2], name[-3:].upper(), name, "zzzz", "a", "", None, "%", "  "]:
        assert importers.indexed_search(spark, path, term).collect() == importers.registry_search(registry, term).collect(), term
    plan = importers.indexed_search(spark, path, "0012")._jdf.queryExecution().executedPlan().toString()
    assert "EqualTo(gram,001)" in plan


def test_accents_are_folded_as_by_decomposition(spark):
    texts = ["ÑAÑA", "ﬁn ½ ㎏ ⑽", "\U0001F100a \U0001F600b", "", None, "tab\tline\nﬀ", "ß ø þ"]
    expected = [t if t is None else unicodedata.normalize("NFKD", t).encode("ascii", "ignore").decode() for t in texts]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    assert [r[0] for r in df.select(strip_accents(F.col("t"))).collect()] == expected
    assert df.where(match_key(F.col("t")) == "fin 12 kg (10)").count() == 1

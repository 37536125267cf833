"""Access to a folder of Parquet tables, one ``<name>.parquet`` per table."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from tradeflow import session
from tradeflow.schema import RAW_LINES_SCHEMA


class TableFolder:
    """The declaration tables of one folder, read lazily and shared by the reports of a run.

    ``lines``        raw declaration lines (fixed all-text schema, never inferred)
    ``declarations`` the normalised lines (see ``operators.normalize``)
    ``dictionary``   code dictionaries in use, one gloss per (dictionary, code)
    ``hs``           chapter table keyed by the two-digit chapter
    ``registry``     importer registry, one current name per id
    """

    def __init__(self, spark: SparkSession, folder: str, table: str | None = None, ledger: str | None = None):
        """``table``/``ledger``: a declarations table built by ``plans.loads``; when given, reports read
        it (typed columns, partition pruning on ``ano`` and ``DD``, Parquet filter pushdown) instead
        of normalising the raw lines of ``folder`` on the fly."""
        self.spark = session.configure(spark)
        self.folder = folder.rstrip("/")
        self.table = table
        self.ledger = ledger

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def read(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.path(name))

    @cached_property
    def lines(self) -> DataFrame:
        return self.spark.read.schema(RAW_LINES_SCHEMA).parquet(self.path("import_lines"))

    @cached_property
    def declarations(self) -> DataFrame:
        if self.table:
            from tradeflow.plans.loads import read_table
            return read_table(self.spark, self.table, self.ledger)
        from tradeflow.operators.normalize import declarations
        return declarations(self.lines)

    @cached_property
    def dictionary(self) -> DataFrame:
        from tradeflow.sources.dims import code_dictionary
        return code_dictionary(self.read("code_glosses"))

    @cached_property
    def hs(self) -> DataFrame:
        from tradeflow.sources.dims import hs_categories
        return hs_categories(self.read("hs_chapters"))

    @cached_property
    def registry_raw(self) -> DataFrame:
        return self.read("importer_registry")

    @cached_property
    def registry(self) -> DataFrame:
        from tradeflow.sources.dims import importer_registry
        return importer_registry(self.registry_raw)

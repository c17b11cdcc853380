"""Readers for the landed input tables used by the built-in jobs."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from costlake import schema
from costlake.sources.reports import Reports, validate_reports


@dataclass(frozen=True)
class Dataset:
    """A folder with one ``<table>.parquet`` file or folder per table, read with explicit schemas."""

    spark: SparkSession
    folder: str

    def _read(self, table: str, table_schema: StructType) -> DataFrame:
        return self.spark.read.schema(table_schema).parquet(self._path(table))

    def _path(self, table: str) -> str:
        return f"{self.folder}/{table}.parquet"

    def as_landed(self, table: str) -> DataFrame:
        """Read a table with the schema stored in its files, for schema validation."""
        return self.spark.read.parquet(self._path(table))

    def cost_lines(self) -> DataFrame:
        """Read raw billing line items, including duplicates and restatements."""
        return self._read("cost_lines", schema.COST_LINES)

    def load_runs(self) -> DataFrame:
        """Read the loader runs and their settings."""
        return self._read("load_runs", schema.LOAD_RUNS)

    def response_pages(self) -> DataFrame:
        """Read recorded cost service responses, one row per page."""
        return self._read("response_pages", schema.RESPONSE_PAGES)

    def reports(self) -> Reports:
        """Resolve pagination and decode the recorded pages."""
        return Reports.decode(self.response_pages())

    def verdicts(self) -> DataFrame:
        """Return each recorded report's validation status and failure cause, if any."""
        return validate_reports(self.response_pages())

    def report_files(self) -> DataFrame:
        """Read daily CSV reports, one row per saved file with its full content."""
        return self._read("report_files", schema.REPORT_FILES)

    def scope_budgets(self) -> DataFrame:
        """Read the history of monthly budgets being set, changed and withdrawn."""
        return self._read("scope_budgets", schema.SCOPE_BUDGETS)

    def export_files(self) -> DataFrame:
        """Read line-item exports, one row per file with its full content."""
        files = self._read("export_files", schema.EXPORT_FILES)
        # CSV text compresses so well that a few input splits can take minutes to parse.
        parallelism = self.spark.sparkContext.defaultParallelism
        if files.rdd.getNumPartitions() < parallelism:
            return files.repartition(parallelism, "file_id")
        return files

    def subscriptions(self) -> DataFrame:
        return self._read("cloud_subscriptions", schema.SUBSCRIPTIONS)

    def management_groups(self) -> DataFrame:
        return self._read("management_groups", schema.MANAGEMENT_GROUPS)

    def meter_catalog(self) -> DataFrame:
        return self._read("meter_catalog", schema.METER_CATALOG)

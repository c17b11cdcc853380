"""The cost data mart: a star schema of monthly facts and dimensions for dashboards."""

from contextlib import ExitStack
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnotnull, lit, max_by, struct

from costlake.analytics.charges import charges
from costlake.functions.money import total
from costlake.operators.keys import group_by_key
from costlake.session import write_settings
from costlake.storage import staged

FACT_KEY = ("usage_month", "subscription_id", "resource_id", "meter_id", "currency")

# Maps each dimension table to its key column and attribute columns.
DIMENSIONS = {
    "subscriptions": ("subscription_id", ("subscription_name", "group_id")),
    "resources": ("resource_id", ("resource_name", "resource_group", "cost_center")),
    "meters": ("meter_id", ("meter_category", "meter_name", "unit_of_measure")),
}

_ATTRIBUTES = [name for _, names in DIMENSIONS.values() for name in names]


class DimensionIntegrityError(ValueError):
    """Raised before publishing when a fact's foreign key matches zero or multiple dimension rows."""


@dataclass(frozen=True)
class CostMart:
    """A directory with the tables ``facts``, ``subscriptions``, ``resources`` and ``meters``."""

    spark: SparkSession
    path: str

    def publish(
        self, lines: DataFrame, subscriptions: DataFrame, meters: DataFrame
    ) -> None:
        """Check that each fact joins to exactly one row per dimension, then overwrite all tables.

        Charges are deduplicated across scopes. Subscription and meter attributes come from their
        lookup tables. Attributes for resources, and for ids missing from a lookup table, come from
        the latest charge.
        """
        lookups = {"subscriptions": subscriptions, "meters": meters}
        with ExitStack() as stack:
            facts = stack.enter_context(staged(_build_facts(lines), "facts"))
            dimensions = {
                name: stack.enter_context(
                    staged(_build_dimension(facts, name, lookups), name)
                )
                for name in DIMENSIONS
            }
            _check(facts, dimensions)
            with write_settings(self.spark):
                for name, df in {**dimensions, "facts": facts.drop("latest")}.items():
                    df.write.mode("overwrite").parquet(f"{self.path}/{name}")

    def table(self, name: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.path}/{name}")

    def read(self) -> DataFrame:
        """Return the facts left-joined to their dimensions. A null key yields null attributes."""
        joined_df = facts = self.table("facts")
        for name, (key, _) in DIMENSIONS.items():
            joined_df = joined_df.join(self.table(name), key, "left")
        return joined_df.select(*facts.columns, *_ATTRIBUTES)


def _build_facts(lines: DataFrame) -> DataFrame:
    """Aggregate monthly facts, keeping each one's ``latest`` charge to avoid rescanning lines."""
    charges_df = charges(
        lines.withColumn("group_id", lit(None).cast("string")), *_ATTRIBUTES
    )
    facts = group_by_key(charges_df, FACT_KEY).agg(
        F.count("*").alias("charge_count"),
        total("cost").cast("double").alias("total_cost"),
        F.max(struct("usage_date", "line_id", *_ATTRIBUTES)).alias("latest"),
    )
    return facts.drop("_key_hash")


def _build_dimension(
    facts: DataFrame, name: str, lookups: dict[str, DataFrame]
) -> DataFrame:
    key, attributes = DIMENSIONS[name]
    charge_attrs = struct(*(f"latest.{field}" for field in attributes))
    ordering = struct("latest.usage_date", "latest.line_id")
    dim_df = (
        facts.filter(isnotnull(key))
        .groupBy(key)
        .agg(max_by(charge_attrs, ordering).alias("described"))
    )
    if name in lookups:
        lookup_df = lookups[name].select(key, struct(*attributes).alias("listed"))
        dim_df = dim_df.join(lookup_df, key, "left")
        dim_df = dim_df.withColumn("described", coalesce("listed", "described"))
    return dim_df.select(key, "described.*")


def _check(facts: DataFrame, dimensions: dict[str, DataFrame]) -> None:
    key_dfs = [
        df.select(
            lit(name).alias("table"), col(key).alias("id"), lit(count).alias("rows")
        )
        for name, (key, _) in DIMENSIONS.items()
        for df, count in ((facts, 0), (dimensions[name], 1))
    ]
    grouped = reduce(DataFrame.union, key_dfs).groupBy("table", "id")
    counts_df = grouped.agg(F.sum("rows").alias("rows"))
    if violation := counts_df.filter("id IS NOT NULL AND rows != 1").first():
        raise DimensionIntegrityError(
            f"{violation.table} has {violation.rows} rows for {violation.id!r}"
        )

"""Schema evolution for the daily cost table: each extra API field becomes a string column.

A registry in the table's ``_columns`` directory provides the schema without opening any data file.
Files written before a column was added are not rewritten; they return null for that column.
"""

import re
from dataclasses import replace
from itertools import count

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, lit, map_keys
from pyspark.sql.types import StructField, StructType

from costlake.schema import DAILY_COSTS, EXTRAS, STRING, struct
from costlake.session import create_local_df
from costlake.sinks.table import CostTable
from costlake.storage import exists

_REGISTRY_SCHEMA = struct(name=STRING, column=STRING)
_INVALID_COLUMN_NAME = re.compile(r"[.`*]|\A_|\A\Z")


def _registry_path(path: str) -> str:
    return f"{path}/_columns/names"


def extra_columns(spark: SparkSession, path: str) -> dict[str, str]:
    """Map each extra field name to its table column, sorted by field name in code point order."""
    if not exists(spark, _registry_path(path)):
        return {}
    return dict(
        sorted(
            spark.read.schema(_REGISTRY_SCHEMA).parquet(_registry_path(path)).collect()
        )
    )


def daily_table(spark: SparkSession, path: str) -> CostTable:
    """Return the table of cost per scope, day and currency, with its registered extra columns."""
    columns = tuple(extra_columns(spark, path).values())
    schema = StructType(
        [*DAILY_COSTS.schema, *(StructField(name, STRING) for name in columns)]
    )
    return CostTable(spark, path, replace(DAILY_COSTS, schema=schema, optional=columns))


def evolve_schema(df: DataFrame, path: str) -> DataFrame:
    """Register a column for each new key in the extras map, then flatten the map into columns.

    A column keeps its API field name unless Spark would misinterpret that name or it collides with
    another column, ignoring case.
    """
    spark = df.sparkSession
    column_mapping = extra_columns(spark, path)
    extra_names = df.select(explode(map_keys(EXTRAS))).distinct().collect()
    if new_names := sorted({name for (name,) in extra_names} - column_mapping.keys()):
        for name in new_names:
            column_mapping[name] = _unique_column_name(
                name, [*DAILY_COSTS.columns, *column_mapping.values()]
            )
        entries = [{"name": name, "column": column_mapping[name]} for name in new_names]
        entries_df = create_local_df(spark, entries, _REGISTRY_SCHEMA).coalesce(1)
        entries_df.write.mode("append").parquet(_registry_path(path))
    flattened_cols = {
        column: col(EXTRAS)[name] for name, column in column_mapping.items()
    }
    return df.withColumns(flattened_cols).drop(EXTRAS)


def non_null_extras(table: CostTable) -> Column:
    """Return a row's non-null extras as an array of ``name``/``value`` structs, sorted by name."""
    columns = extra_columns(table.spark, table.path).items()
    pairs = array(
        *(F.struct(lit(name), col(column).alias("v")) for name, column in columns)
    )
    named_pairs = pairs.cast("array<struct<name:string,value:string>>")
    return F.filter(named_pairs, lambda pair: pair["value"].isNotNull())


def _unique_column_name(name: str, columns: list[str]) -> str:
    existing_names = {column.casefold() for column in columns}
    if name.casefold() not in existing_names and not _INVALID_COLUMN_NAME.search(name):
        return name
    candidates = (
        f"extra{number}_{_INVALID_COLUMN_NAME.sub('_', name)}" for number in count(1)
    )
    return next(
        column for column in candidates if column.casefold() not in existing_names
    )

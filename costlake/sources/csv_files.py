"""Read CSV files from a folder and parse each file using its own header."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    get,
    greatest,
    inline,
    lit,
    posexplode,
    sequence,
    size,
    struct,
    transform,
)
from pyspark.sql.types import StructType

from costlake.functions.csv import RFC_4180, parse_header, split_fields, split_records
from costlake.functions.text import evaluate_once
from costlake.sources.files import find_files, read_files

_RECORDS_PER_CHUNK = 500


def is_csv(file_name: Column) -> Column:
    return file_name.endswith(".csv")


def read_cost_csv(
    spark: SparkSession, path: str, schema: StructType | None = None
) -> DataFrame:
    """Read UTF-8 CSV files of any size that share a header, allowing multiline quoted fields.

    Without a schema, types are inferred, which takes a second pass and converts IDs such as
    ``007`` to numbers. A file with a different header raises instead of being read by position.
    """
    reader = spark.read.options(**RFC_4180, multiLine=True, enforceSchema=False)
    return reader.csv(path, schema=schema, inferSchema=schema is None)


def read_csv_folder(
    spark: SparkSession, folder: str, *, recursive: bool = False
) -> DataFrame:
    """Return ``file_name`` and ``content`` for each ``*.csv`` file, including hidden files.

    Use this for files with differing headers. Each file must fit in a single value (under 2 GB).
    With ``recursive``, subfolders are included and ``file_name`` is relative to ``folder``.
    """
    files = find_files(spark, folder, recursive=recursive)
    return read_files(files.filter(is_csv(col("file_name"))), folder)


def explode_records(
    files: DataFrame,
    *,
    per_file: Mapping[str, Column] | None = None,
    repartition: bool = True
) -> DataFrame:
    """Explode ``content`` into one row per record, with ``header``, ``record_no`` and ``fields``.

    Records are numbered from 1, excluding the header. ``per_file`` adds columns that depend only
    on ``header`` and are computed once per file rather than once per record.

    Only finding record boundaries needs a sequential scan of the whole file. Records are then
    distributed across tasks in chunks; disable ``repartition`` if all files are known to be small.
    """
    chunk_size = lit(_RECORDS_PER_CHUNK)
    chunk_offsets = sequence(lit(0), greatest(size("lines") - 2, lit(0)), chunk_size)

    def build_chunk(offset: Column) -> Column:
        return struct(
            offset.alias("before"),
            F.slice("lines", offset + 2, chunk_size).alias("records"),
        )

    chunks = (
        files.withColumn("header", parse_header(col("content")))
        .withColumns(per_file or {})
        .withColumn("lines", evaluate_once(split_records(col("content"))))
        .select("*", inline(transform(chunk_offsets, build_chunk)))
        .drop("content", "lines")
    )
    if repartition:
        chunks = chunks.repartition("before", *files.drop("content").columns)
    return (
        chunks.select("*", posexplode("records").alias("record_no", "record"))
        .withColumn("record_no", col("before") + col("record_no").cast("bigint") + 1)
        .withColumn("fields", evaluate_once(split_fields(col("record"))))
        .drop("before", "records", "record")
    )


def get_field_by_name(name: Column | str) -> Column:
    """Look up a value in ``fields`` by its ``header`` name; null if the column does not exist."""
    return get("fields", array_position("header", name).cast("int") - 1)

"""Shared helpers for corpus operators: document keys, text normalization, UDFs and checkpoints."""

import re
import unicodedata
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, struct
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from costlake.session import overriding
from costlake.shipping import ship_package
from costlake.storage import materialize

DOC_KEY = ["doc", "variant"]

Batches = Iterator[pa.RecordBatch]

_MAX_DOC_ID = 2**63 - 1
_CHECKPOINT_CONF = {
    # A step's shuffle files are no longer needed once it is checkpointed.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.parquet.compression.codec": "zstd",
}

# Kana and CJK ideographs, which are written without spaces.
_CJK_CHARACTER = re.compile(r"[\u3040-\u30ff\u3400-\u9fff]")
_NON_ASCII_PUNCTUATION = re.compile(r"[^\x00-\x7f\w]")
_ASCII_PUNCTUATION = bytes(
    code for code in range(128) if not chr(code).isalnum() and code != 10
)
_PUNCTUATION_TO_SPACE = bytes.maketrans(
    _ASCII_PUNCTUATION, b" " * len(_ASCII_PUNCTUATION)
)


def doc_key_columns() -> list[Column]:
    """Return the ``doc`` and ``variant`` key columns that identify and order documents.

    Null ids sort last. Different texts with a duplicate id are ordered by a 32-bit hash, and rows
    with the same id and text are treated as the same document.
    """
    doc_id = col("doc_id").cast("long")
    return [
        coalesce(doc_id, lit(_MAX_DOC_ID)).alias("doc"),
        F.hash(doc_id, text_bytes()).alias("variant"),
    ]


def with_doc_key(docs: DataFrame) -> DataFrame:
    """Add the document key, nesting input columns in a ``row`` struct to avoid name collisions."""
    return docs.select(*doc_key_columns(), struct("*").alias("row"))


def text_bytes(text_col: str = "text") -> Column:
    """Cast a text column to UTF-8 bytes, treating null as empty."""
    return coalesce(col(text_col), lit("")).cast("binary")


def as_text(data: bytes) -> str:
    return data.decode("utf-8", "replace")


def normalize_text(text: str) -> bytes:
    """Normalize case, Unicode form and punctuation for whitespace tokenization.

    Line feeds are preserved and all other non-alphanumeric characters become spaces. Each kana or
    CJK ideograph becomes a separate word.
    """
    if not text.isascii():
        text = _NON_ASCII_PUNCTUATION.sub(" ", unicodedata.normalize("NFKC", text))
        text = _CJK_CHARACTER.sub(r" \g<0> ", text)
    return text.casefold().encode().translate(_PUNCTUATION_TO_SPACE)


def make_batch_udf(
    func: Callable[..., pa.Array], return_type: str
) -> Callable[..., Column]:
    """Create a vectorized UDF that applies ``func`` to Arrow arrays."""

    def apply(*columns: pa.Array) -> pa.Array:
        return func(*columns)

    ship_package(SparkSession.active())
    return arrow_udf(apply, DataType.fromDDL(return_type))


def make_row_udf(
    func: Callable[..., object], return_type: str
) -> Callable[..., Column]:
    """Create a UDF that applies ``func`` to each row of an Arrow batch."""
    arrow_type = to_arrow_type(DataType.fromDDL(return_type))

    def apply_to_rows(*columns: pa.Array) -> pa.Array:
        rows = ([value.as_py() for value in row] for row in zip(*columns))
        return pa.array([func(*row) for row in rows], arrow_type)

    return make_batch_udf(apply_to_rows, return_type)


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Ship this package to the executors and apply ``func`` with ``mapInArrow``."""
    ship_package(df.sparkSession)
    return df.mapInArrow(func, schema)


def checkpoint_step(df: DataFrame, label: str) -> DataFrame:
    """Checkpoint a DataFrame to shared scratch storage and clean up its shuffle files."""
    with overriding(df.sparkSession, _CHECKPOINT_CONF):
        return materialize(df, label)

"""Detect licenses by matching digests of normalized text.

Copies of a license differ in case, punctuation, line breaks, comment markers, copyright lines and
regional spellings. Normalization removes these differences, so the SHA-256 of the result serves as
a join key against the digests of known licenses. Matching is exact: changing one word makes it a
different license. Each paragraph and line is also looked up, to detect headers and one-line
notices embedded in other documents.
"""

import re
from collections.abc import Iterable
from hashlib import sha256
from itertools import groupby

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_set,
    lower,
    octet_length,
    posexplode_outer,
    regexp_replace,
    sort_array,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from costlake.llm.documents import (
    as_text,
    normalize_text,
    make_row_udf,
    checkpoint_step,
    text_bytes,
)
from costlake.llm.license_texts import EQUIVALENT_PHRASES, EQUIVALENT_WORDS, known_texts
from costlake.session import create_local_df

_COPYRIGHT_LINE = re.compile(
    r"""^[^\w\n©]*
    (?: copyright [ \t:]* (?: \(c\) | © | \d{4} | [<\[{] ) | © | (?<=\()c\) [ \t]* \d{4} )
    .* (?: \n [^\w\n]* all[ ]rights[ ]reserved [^\w\n]* $ )?""",
    re.IGNORECASE | re.MULTILINE | re.VERBOSE,
)
_COPYRIGHT_HINTS = ("copyright", "©", "(c)")
_WORDS = {variant.encode(): word.encode() for variant, word in EQUIVALENT_WORDS.items()}
_PHRASES = [
    (f" {old} ".encode(), f" {new} ".encode())
    for old, new in EQUIVALENT_PHRASES.items()
]
_PHRASE_ENDS = {old.split()[-1] for old, _ in _PHRASES}
_DIGEST_BYTES = 32


def canonical_lines(data: bytes) -> list[bytes]:
    """Normalize each line to canonical words. Copyright and wordless lines become empty."""
    text = as_text(data)
    lowercase_text = text.lower()
    if any(hint in lowercase_text for hint in _COPYRIGHT_HINTS):
        text = _COPYRIGHT_LINE.sub("", text)
    lines = map(bytes.split, normalize_text(text.replace("&", " and ")).split(b"\n"))
    return [b" ".join(map(_WORDS.get, words, words)) for words in lines]


def _digest_lines(
    lines: Iterable[bytes], normalize_phrases: bool = True
) -> bytes | None:
    if not (text := b" ".join(filter(None, lines))):
        return None
    for old, new in _PHRASES if normalize_phrases else ():
        text = (b" " + text + b" ").replace(old, new)[1:-1]
    return sha256(text).digest()


def _compute_digests(data: bytes) -> list[bytes | None]:
    """Return the digest of the full text, followed by the digests of its paragraphs and lines."""
    lines = canonical_lines(data)
    normalize_phrases = not _PHRASE_ENDS.isdisjoint(b" ".join(lines).split())
    paragraphs = [
        b" ".join(group) for non_empty, group in groupby(lines, bool) if non_empty
    ]
    parts = filter(None, dict.fromkeys(paragraphs + lines))
    return [
        _digest_lines(lines, normalize_phrases),
        *(_digest_lines([part], normalize_phrases) for part in parts),
    ]


def canonical_digest(text_col: str = "text") -> Column:
    """Return the SHA-256 of the normalized text, or null if it has no words."""
    return make_row_udf(lambda data: _digest_lines(canonical_lines(data)), "binary")(
        text_bytes(text_col)
    )


def known_licenses(spark: SparkSession) -> DataFrame:
    """Return the built-in catalog: short licenses in full, standard headers and one-line notices."""
    rows = [
        {"license_id": license_id, "text": text} for license_id, text in known_texts()
    ]
    return create_local_df(
        spark, rows, StructType.fromDDL("license_id string, text string")
    )


def read_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Read a catalog from a folder of ``<license_id>.txt`` files, such as the SPDX license list."""
    license_id = regexp_replace("_metadata.file_name", r"\.txt$", "")
    files_df = spark.read.text(folder, wholetext=True)
    return files_df.select(license_id.alias("license_id"), col("value").alias("text"))


def scan_licenses(
    docs: DataFrame,
    catalog: DataFrame | None = None,
    max_broadcast_bytes: int = 32 << 20,
) -> DataFrame:
    """Match documents against a catalog of ``license_id`` and ``text`` (built-in by default).

    Returns one row per document: ``doc_id``, the hex ``digest`` of its normalized text, the
    ``license_id`` matching the full text (the lowest if several match), and the sorted ``licenses``
    matching the full text or any paragraph or line. Null texts and texts without words have a null
    digest and never match. Rows are deduplicated by id and text. Catalog rows with a null id are
    ignored.

    A catalog of up to ``max_broadcast_bytes`` is broadcast; a larger one uses a shuffle join.
    """
    catalog = known_licenses(docs.sparkSession) if catalog is None else catalog
    lookup_df = checkpoint_step(
        catalog.select("license_id", canonical_digest().alias("digest"))
        .distinct()
        .dropna(),
        "licenses",
    )
    lookup_bytes = (
        lookup_df.select(F.sum(octet_length("license_id") + _DIGEST_BYTES)).first()[0]
        or 0
    )
    digests = make_row_udf(_compute_digests, "array<binary>")(text_bytes())
    parts_df = docs.select(
        "doc_id",
        xxhash64(text_bytes()).alias("variant"),
        posexplode_outer(digests).alias("part", "digest"),
    )
    is_full_text = col("part") == 0
    return (
        parts_df.join(
            broadcast(lookup_df) if lookup_bytes <= max_broadcast_bytes else lookup_df,
            "digest",
            "left",
        )
        .filter(is_full_text | col("license_id").isNotNull())
        .groupBy("doc_id", "variant")
        .agg(
            lower(F.hex(F.max(when(is_full_text, col("digest"))))).alias("digest"),
            F.min(when(is_full_text, col("license_id"))).alias("license_id"),
            sort_array(collect_set("license_id")).alias("licenses"),
        )
        .drop("variant")
    )

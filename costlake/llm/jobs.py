"""Predefined corpus jobs with production settings; each takes ``(spark, data_dir)``.

``data_dir`` holds the tables ``documents``, ``labels`` and ``benchmark`` as ``<name>.parquet``. Each
job runs one operator over all documents and returns one row per document. Large outputs are
summarized as counts and digests, which can be used to compare runs.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, crc32, length, sha2, size

from costlake.llm.compression_bands import CompressionRules
from costlake.llm.decontamination import Decontaminator
from costlake.llm.licenses import scan_licenses
from costlake.llm.pieces import SentencePieceCodec
from costlake.llm.quality import QualityClassifier
from costlake.llm.repeats import SubstringDeduplicator
from costlake.llm.simhash import SimHash
from costlake.llm.token_files import TokenFiles
from costlake.llm.vocabularies import resolve_vocabulary_path
from costlake.plans import resolve_output_folder

SENTENCEPIECE_MODEL = "piece_bpe_32k.model"
BYTE_TOKENIZER = "byte_bpe_50k.json"


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def is_held_out() -> Column:
    """Return a predicate for the 25% test split, whose labels are excluded from training."""
    hash_bucket = crc32(col("doc_id").cast("string").cast("binary")) % 4
    return hash_bucket.eqNullSafe(2)


def train_quality_classifier(docs: DataFrame, data_dir: str) -> QualityClassifier:
    """Train a quality classifier on ``docs``, excluding the held-out labels."""
    labels = read_table(docs.sparkSession, data_dir, "labels")
    return QualityClassifier.fit(docs, labels.filter(~is_held_out()))


def judge_by_compression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report word counts, compression ratios and quality rule results for each document."""
    return CompressionRules().report(read_table(spark, data_dir, "documents"))


def measure_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate substrings of 100+ bytes and report removal counts and the remainder's digest."""
    deduplicated_df = SubstringDeduplicator().report(
        read_table(spark, data_dir, "documents")
    )
    return deduplicated_df.select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - length("kept")).alias("n_removed"),
        size("spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def group_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the lowest id in its near-duplicate group."""
    return SimHash().report(read_table(spark, data_dir, "documents"))


def encode_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's SentencePiece token count and digests of its ids and decoded text."""
    codec = SentencePieceCodec(
        spark, resolve_vocabulary_path(SENTENCEPIECE_MODEL, tokenizer_dir)
    )
    ids_string = array_join(col("ids").cast("array<string>"), " ")
    return codec.encode_documents(
        read_table(spark, data_dir, "documents"), decode=True
    ).select(
        "doc_id",
        "n_tokens",
        sha2(ids_string, 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def score_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with a rule ensemble trained without the held-out labels."""
    docs = read_table(spark, data_dir, "documents")
    scored_df = train_quality_classifier(docs, data_dir).report(docs)
    return scored_df.select(
        "doc_id", is_held_out().alias("held_out"), "score", "predicted"
    )


def find_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark item with up to 20% of its words edited."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return Decontaminator().report(docs, benchmark)


def find_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect known license texts and notices in each document."""
    return scan_licenses(read_table(spark, data_dir, "documents"))


def export_token_ids(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write all texts as seekable token files, then read them back and checksum each document."""
    token_files = TokenFiles(spark, resolve_output_folder(spark, out))
    docs = read_table(spark, data_dir, "documents")
    tokens_df = token_files.write(
        docs, resolve_vocabulary_path(BYTE_TOKENIZER, tokenizer_dir)
    ).read(packed=True)
    return tokens_df.withColumn("ids_crc32", crc32("ids")).drop("ids")

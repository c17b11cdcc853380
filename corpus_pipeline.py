"""Convert raw documents to training tokens: filter, deduplicate, decontaminate and encode.

Each stage is a function of ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory containing
the ``documents``, ``labels`` and ``benchmark`` tables. Every stage except the last preserves its
input columns. See each operator for how it handles nulls, empty text and duplicate rows. All stages
return an empty table for empty input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from costlake.llm.decontamination import Decontaminator
from costlake.llm.documents import checkpoint_step
from costlake.llm.jobs import SENTENCEPIECE_MODEL, read_table, train_quality_classifier
from costlake.llm.pieces import SentencePieceCodec
from costlake.llm.repeats import SubstringDeduplicator
from costlake.llm.simhash import SimHash
from costlake.llm.vocabularies import resolve_vocabulary_path
from costlake.storage import release


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with the quality classifier, keeping all of them if there are no labels."""
    return train_quality_classifier(docs, sf_dir).keep(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the row with the lowest id in each group."""
    return SimHash().keep_first(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove repeats of earlier passages, update ``n_chars`` and drop documents left empty."""
    deduplicated = SubstringDeduplicator().remove(docs)
    if "n_chars" not in docs.columns:
        return deduplicated
    return deduplicated.withColumn(
        "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an exact or near match of a benchmark item."""
    return Decontaminator().keep_clean(docs, read_table(spark, sf_dir, "benchmark"))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize with SentencePiece and return ``doc_id``, ``ids`` (with EOS) and ``n_tokens``."""
    return SentencePieceCodec(
        spark, resolve_vocabulary_path(SENTENCEPIECE_MODEL)
    ).encode_documents(docs)


STAGES = [
    ("quality_classifier", drop_low_quality),
    ("simhash_near_dedup", drop_near_duplicates),
    ("suffix_array_dedup", cut_repeated_passages),
    ("benchmark_decontamination", drop_contaminated),
    ("sentencepiece_encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages on ``documents``, checkpointing each result to Parquet for the next stage."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs, previous_docs = checkpoint_step(stage(spark, docs, sf_dir), name), docs
        release(previous_docs)
    return docs

"""Token ids stored in seekable Zstandard files, with random access to individual documents.

A file holds one frame per document, in ascending ``doc_id`` order. A frame contains the document's
token ids and an end token id, as little-endian unsigned integers: 16-bit if the vocabulary fits,
otherwise 32-bit. A final skippable frame stores that width and the document ids, followed by the
seek table (see ``seekable``). The Parquet table ``manifest`` lists the files in order.

Tasks write files through PyArrow, so the folder must be on a shared mount, HDFS, S3 or another
store that both Spark and PyArrow can access. A file is renamed into place only once it is complete,
and a retried task writes the same bytes under the same names. The manifest is written last.
"""

import uuid
from collections.abc import Collection, Iterable, Iterator
from dataclasses import dataclass
from itertools import chain
from pathlib import Path
from typing import BinaryIO

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, zeroifnull

from costlake.llm.byte_bpe import TextTokenizer
from costlake.llm.documents import (
    DOC_KEY,
    Batches,
    doc_key_columns,
    map_batches,
    checkpoint_step,
    text_bytes,
)
from costlake.llm.seekable import SeekableReader, SeekableWriter
from costlake.llm.vocabularies import chunk_texts
from costlake.session import get_shuffle_partitions
from costlake.sources.files import resolve_filesystem
from costlake.storage import list_folder, qualify_path, release

_MANIFEST_SCHEMA = """
    file string, n_docs long, n_tokens long, n_bytes long, min_doc_id long, max_doc_id long
"""
_DOCUMENT_SCHEMA = "doc_id long, start long, n_tokens long"
_DOCUMENT_ID = np.dtype([("doc_id", "<i8"), ("is_null", "?")])
_MAX_DOCS_PER_FILE = 1 << 20
_READ_BYTES = 4 << 20
_WRITE_BUFFER_BYTES = 1 << 20

# A document's id and the content of its frame.
_Frame = tuple[int | None, bytes]


@dataclass(frozen=True)
class TokenFiles:
    """A folder of token files and their manifest."""

    spark: SparkSession
    path: str

    def write(
        self,
        docs: DataFrame,
        tokenizer_file: str | Path,
        *,
        end_id: int = 0,
        max_file_bytes: int = 256 << 20,
        level: int = 3,
    ) -> "TokenFiles":
        """Tokenize every text with a ``tokenizer.json`` and write the files to a new folder.

        A null or empty text is encoded as just ``end_id``. Every row is written, including
        duplicates. Rows with the same id are ordered by a hash of their text, and null ids sort
        last. An empty input produces an empty manifest.
        """
        if list_folder(self.spark, self.path):
            raise FileExistsError(f"{self.path} is not empty")
        tokenizer = self.spark.sparkContext.broadcast(
            TextTokenizer.from_file(tokenizer_file)
        )
        writer = _TokenFileWriter(
            qualify_path(self.spark, self.path),
            tokenizer,
            end_id,
            max_file_bytes,
            level,
        )
        sorted_docs = (
            docs.select(
                *doc_key_columns(),
                col("doc_id").cast("long"),
                text_bytes().alias("bytes"),
            )
            .repartitionByRange(get_shuffle_partitions(self.spark), *DOC_KEY)
            .sortWithinPartitions(*DOC_KEY)
        )
        files = checkpoint_step(
            map_batches(sorted_docs, writer.write_partition, _MANIFEST_SCHEMA),
            "token-files",
        )
        preceding_window = Window.orderBy("file").rowsBetween(
            Window.unboundedPreceding, -1
        )
        token_offset = zeroifnull(F.sum("n_tokens").over(preceding_window))
        files.withColumn("start", token_offset).write.parquet(f"{self.path}/manifest")
        release(files)
        return self

    def manifest(self) -> DataFrame:
        """Return one row per file, with its sizes, document id range and starting token offset."""
        return self.spark.read.parquet(f"{self.path}/manifest")

    def read(
        self, doc_ids: Collection[int] | None = None, *, packed: bool = False
    ) -> DataFrame:
        """Read each document's ``doc_id``, token offset (``start``) and token ``ids``.

        If ``doc_ids`` is given, files are pruned by id range, and only the requested documents'
        frames are fetched and decompressed. A corrupt frame raises ``CorruptFile``. With
        ``packed``, ``ids`` is binary (little-endian unsigned 32-bit integers) instead of an array.
        """
        requested_ids = (
            None if doc_ids is None else np.unique(np.fromiter(doc_ids, np.int64))
        )
        folder = qualify_path(self.spark, self.path)

        def read_files(batches: Batches) -> Batches:
            for entry in (entry for batch in batches for entry in batch.to_pylist()):
                if requested_ids is None or _may_contain_docs(entry, requested_ids):
                    file_system, path = resolve_filesystem(f"{folder}/{entry['file']}")
                    with file_system.open_input_file(path) as stream:
                        yield from read_token_file(
                            stream, requested_ids, entry["start"], packed
                        )

        files = self.manifest().repartition(get_shuffle_partitions(self.spark))
        ids_type = "binary" if packed else "array<int>"
        return map_batches(files, read_files, f"{_DOCUMENT_SCHEMA}, ids {ids_type}")


def read_token_file(
    stream: BinaryIO,
    doc_ids: Collection[int] | None = None,
    base_offset: int = 0,
    packed: bool = False,
) -> Batches:
    """Yield batches of a file's documents, optionally filtered by id; usable in a data loader."""
    reader = SeekableReader(stream)
    metadata = reader.note(-1)
    width = metadata[0]
    doc_entries = np.frombuffer(metadata, _DOCUMENT_ID, offset=1)
    token_counts = reader.content_sizes[:-1] // width
    offsets = np.cumsum(token_counts) - token_counts
    frame_indices = np.arange(len(doc_entries))
    if doc_ids is not None:
        frame_indices = frame_indices[
            np.isin(doc_entries["doc_id"], list(doc_ids)) & ~doc_entries["is_null"]
        ]
    is_boundary = (np.diff(frame_indices) > 1) | (
        np.diff(offsets[frame_indices] * width // _READ_BYTES) > 0
    )
    for run in filter(len, np.split(frame_indices, np.flatnonzero(is_boundary) + 1)):
        token_ids = np.frombuffer(
            b"".join(reader.frames(run[0], run[-1] + 1)), f"<u{width}"
        )
        yield pa.record_batch(
            {
                "doc_id": pa.array(
                    doc_entries["doc_id"][run], mask=doc_entries["is_null"][run]
                ),
                "start": base_offset + offsets[run],
                "n_tokens": token_counts[run],
                "ids": _id_column(token_ids.astype("<i4"), token_counts[run], packed),
            }
        )


def _id_column(
    token_ids: np.ndarray, token_counts: np.ndarray, packed: bool
) -> pa.Array:
    offsets = np.append(0, np.cumsum(token_counts)).astype(np.int32)
    if not packed:
        return pa.ListArray.from_arrays(offsets, token_ids)
    buffers = [
        None,
        pa.py_buffer(offsets * token_ids.itemsize),
        pa.py_buffer(token_ids),
    ]
    return pa.Array.from_buffers(pa.binary(), len(token_counts), buffers)


def _may_contain_docs(entry: dict, sorted_doc_ids: np.ndarray) -> bool:
    if entry["min_doc_id"] is None:
        return False
    low = sorted_doc_ids.searchsorted(entry["min_doc_id"])
    return low < sorted_doc_ids.searchsorted(entry["max_doc_id"], "right")


@dataclass(frozen=True)
class _TokenFileWriter:
    folder: str
    tokenizer: Broadcast
    end_id: int
    max_file_bytes: int
    level: int

    def write_partition(self, batches: Batches) -> Batches:
        width = 2 if max(self.tokenizer.value.size, self.end_id + 1) <= 1 << 16 else 4
        frames = self._frames(batches, width)
        # Each file keeps consuming frames from the shared iterator until it is full.
        for file_index, first_frame in enumerate(frames):
            name = f"tokens-{TaskContext.get().partitionId():08d}-{file_index:06d}.zst"
            entry = self._write_file(name, chain([first_frame], frames), width)
            fields = [
                (column, pa.string() if column == "file" else pa.int64())
                for column in entry
            ]
            yield pa.RecordBatch.from_pylist([entry], pa.schema(fields))

    def _frames(self, batches: Batches, width: int) -> Iterator[_Frame]:
        end_token = self.end_id.to_bytes(width, "little")
        for batch in batches:
            encoded_chunks = map(
                self.tokenizer.value.encode, chunk_texts(batch["bytes"])
            )
            for doc_id, token_ids in zip(
                batch["doc_id"].to_pylist(), chain.from_iterable(encoded_chunks)
            ):
                yield doc_id, token_ids.astype(f"<u{width}").tobytes() + end_token

    def _write_file(self, name: str, frames: Iterable[_Frame], width: int) -> dict:
        file_system, folder = resolve_filesystem(self.folder)
        file_system.create_dir(folder)
        temp_path = f"{folder}/.{name}.{uuid.uuid4().hex}"
        doc_ids, content_bytes = [], 0
        with file_system.open_output_stream(
            temp_path, None, _WRITE_BUFFER_BYTES
        ) as stream:
            writer = SeekableWriter(stream, self.level)
            for doc_id, content in frames:
                writer.add_frame(content)
                doc_ids.append(doc_id)
                content_bytes += len(content)
                if (
                    writer.size >= self.max_file_bytes
                    or len(doc_ids) == _MAX_DOCS_PER_FILE
                ):
                    break
            doc_entries = np.fromiter(
                ((id_ or 0, id_ is None) for id_ in doc_ids), _DOCUMENT_ID
            )
            writer.add_note(bytes([width]) + doc_entries.tobytes())
            writer.finish()
        file_system.move(temp_path, f"{folder}/{name}")
        non_null_ids = [doc_id for doc_id in doc_ids if doc_id is not None]
        return {
            "file": name,
            "n_docs": len(doc_ids),
            "n_tokens": content_bytes // width,
            "n_bytes": writer.size,
            "min_doc_id": min(non_null_ids, default=None),
            "max_doc_id": max(non_null_ids, default=None),
        }

"""Quality rules based on word counts and on compression ratio relative to similar-length prose.

The Zstandard ratio of prose (compressed / original size) depends mostly on length. A much lower
ratio indicates repetitive text; a much higher one indicates noise such as encoded binary data. A
long text's overall ratio can mask a low-quality section, so fixed-size chunks are also checked.
"""

from bisect import bisect_right
from collections import Counter
from dataclasses import dataclass
from functools import cache
from typing import NamedTuple

import zstandard
from pyspark.sql import Column, DataFrame

from costlake.llm.documents import make_row_udf, text_bytes


class CompressionBand(NamedTuple):
    """The accepted compression ratio range for prose of at least ``min_bytes`` UTF-8 bytes."""

    min_bytes: int
    low: float
    high: float


# Prose compresses to about 0.8 at 128 bytes, 0.5 at 1 KB and 0.35 at 32 KB. Base64 of random bytes
# stays above 1.0, 0.79 and 0.75.
PROSE_BANDS = (
    CompressionBand(0, 0.45, float("inf")),
    CompressionBand(128, 0.40, 1.00),
    CompressionBand(256, 0.35, 0.84),
    CompressionBand(512, 0.30, 0.78),
    CompressionBand(1024, 0.26, 0.74),
    CompressionBand(4096, 0.22, 0.70),
    CompressionBand(16384, 0.18, 0.68),
)

_SYMBOLS = b"#*$%&|<>"
_SPACES_AND_CONTINUATION_BYTES = b" \t\n\x0b\x0c\r" + bytes(range(0x80, 0xC0))
_METRICS_SCHEMA = """
    n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long,
    base_failed boolean, kept boolean, reason string,
    ratio double, n_chunks long, n_repetitive_chunks long, n_incompressible_chunks long
"""


@dataclass(frozen=True)
class CompressionRules:
    """Rejects texts that are too short, repetitive or outside the compression range of prose.

    Rows are evaluated independently, so duplicates and null ids get no special handling. A null or
    empty text has zero words and a null ratio, and is rejected as too short.

    Attributes:
        bands: Ratio thresholds by length, ascending from 0 bytes. Chunks use their own size's band.
        chunk_bytes: The chunk size. The last chunk is aligned to the text's end and may overlap.
        max_bad_chunks: The maximum fraction of a text's chunks that may fall outside their band.
        min_words: The minimum word count, splitting on ASCII whitespace.
        max_repeat_percent: The maximum percentage of words covered by repeated word trigrams.
        level: The zstandard compression level that the bands were calibrated at.
    """

    bands: tuple[CompressionBand, ...] = PROSE_BANDS
    chunk_bytes: int = 1024
    max_bad_chunks: float = 0.3
    min_words: int = 50
    max_repeat_percent: int = 50
    level: int = 3

    def __post_init__(self):
        lengths = [band.min_bytes for band in self.bands]
        if (
            lengths[:1] != [0]
            or lengths != sorted(set(lengths))
            or self.chunk_bytes < 1
        ):
            raise ValueError(
                "bands must ascend from 0 bytes, and chunk_bytes must be positive"
            )

    def report(self, docs: DataFrame) -> DataFrame:
        """Return each row's ``doc_id``, counts, ratio, ``kept`` flag and rejection reason."""
        return docs.select("doc_id", self.measures().alias("found")).select(
            "doc_id", "found.*"
        )

    def keep(self, docs: DataFrame) -> DataFrame:
        """Return the documents that pass every rule."""
        return docs.filter(self.measures()["kept"])

    def measures(self, text_col: str = "text") -> Column:
        """Return the report metrics as a struct column."""
        return make_row_udf(self._measure, _METRICS_SCHEMA)(text_bytes(text_col))

    def _measure(self, data: bytes) -> dict:
        counts = _count_words(data)
        base_reason = self._base_fault(counts)
        ratio, ratio_reason = self._judge(data) if data else (None, None)
        chunk_counts = Counter(self._judge(chunk)[1] for chunk in self._chunks(data))
        n_repetitive = chunk_counts["repetitive"]
        n_incompressible = chunk_counts["incompressible"]
        chunk_reason = None
        if n_repetitive + n_incompressible > self.max_bad_chunks * chunk_counts.total():
            chunk_reason = (
                "repetitive_parts"
                if n_repetitive >= n_incompressible
                else "noisy_parts"
            )
        reason = base_reason or ratio_reason or chunk_reason
        return counts | {
            "base_failed": base_reason is not None,
            "kept": reason is None,
            "reason": reason,
            "ratio": ratio,
            "n_chunks": chunk_counts.total(),
            "n_repetitive_chunks": n_repetitive,
            "n_incompressible_chunks": n_incompressible,
        }

    def _base_fault(self, counts: dict) -> str | None:
        if counts["n_words"] < self.min_words:
            return "too_short"
        if 100 * counts["n_repeat_words"] > self.max_repeat_percent * counts["n_words"]:
            return "repeated_phrases"
        return None

    def _chunks(self, data: bytes) -> list[memoryview]:
        last_start = len(data) - self.chunk_bytes
        starts = (
            [*range(0, last_start, self.chunk_bytes), last_start]
            if last_start >= 0
            else []
        )
        return [memoryview(data)[start : start + self.chunk_bytes] for start in starts]

    def _judge(self, data: bytes | memoryview) -> tuple[float, str | None]:
        ratio = len(_compressor(self.level).compress(data)) / len(data)
        band = self.bands[
            bisect_right(self.bands, len(data), key=lambda band: band.min_bytes) - 1
        ]
        if ratio < band.low:
            return ratio, "repetitive"
        return ratio, "incompressible" if ratio > band.high else None


@cache
def _compressor(level: int) -> zstandard.ZstdCompressor:
    return zstandard.ZstdCompressor(level, write_content_size=False)


def _count_words(data: bytes) -> dict[str, int]:
    words = data.split()
    lines = [line for line in data.split(b"\n") if line.strip()]
    return {
        "n_words": len(words),
        "word_chars": len(data.translate(None, _SPACES_AND_CONTINUATION_BYTES)),
        "n_symbols": len(data) - len(data.translate(None, _SYMBOLS)),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": _words_in_repeated_windows(words),
    }


def _words_in_repeated_windows(words: list[bytes]) -> int:
    shifted = (words, words[1:], words[2:])
    trigram_counts = Counter(zip(*shifted))
    if len(trigram_counts) >= len(words) - 2:
        return 0
    n_covered = covered_until = 0
    for end, trigram in enumerate(zip(*shifted), start=3):
        if trigram_counts[trigram] > 1:
            n_covered += min(3, end - covered_until)
            covered_until = end
    return n_covered

"""A quality classifier: a sparse rule ensemble over statistics of the text alone."""

import string
from collections import Counter
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, broadcast, col, explode, struct, xxhash64

from costlake.llm.documents import make_row_udf, text_bytes
from costlake.llm.rule_ensemble import RuleEnsemble, RuleLearner


class TextStatistics(NamedTuple):
    """What the rules are about. Lengths are in bytes, and a share of nothing is 0."""

    words: float
    mean_word_length: float
    words_per_line: float
    short_word_share: float
    top_word_share: float
    repeated_word_share: float
    repeated_pair_share: float
    repeated_line_share: float
    unfinished_line_share: float
    upper_case_share: float
    digit_share: float
    punctuation_share: float
    exclamation_share: float
    symbol_share: float


_SENTENCE_MARKS = ".,;:?'\"()-"
_CHARACTER_CLASSES = {
    "U": string.ascii_uppercase,
    "l": string.ascii_lowercase,
    "9": string.digits,
    ".": _SENTENCE_MARKS,
    "!": "!",
    "#": "".join(
        mark for mark in string.punctuation if mark not in f"{_SENTENCE_MARKS}!"
    ),
}
_TO_CLASS = bytes.maketrans(
    "".join(_CHARACTER_CLASSES.values()).encode(),
    "".join(
        name * len(members) for name, members in _CHARACTER_CLASSES.items()
    ).encode(),
)
_SHORT_WORD_LENGTHS = (2, 3, 4)


def _safe_ratio(part: int, whole: int) -> float:
    return part / whole if whole else 0.0


def measure_text(data: bytes) -> TextStatistics:
    """The statistics of a whole UTF-8 text."""
    words = data.lower().split()
    lengths = Counter(map(len, words))
    visible = sum(length * count for length, count in lengths.items())
    frequencies = Counter(words)
    pairs = max(len(words) - 1, 0)
    lines = list(filter(None, map(bytes.strip, data.split(b"\n"))))
    count_of = data.translate(_TO_CLASS).count
    return TextStatistics(
        words=float(len(words)),
        mean_word_length=_safe_ratio(visible, len(words)),
        words_per_line=_safe_ratio(len(words), len(lines)),
        short_word_share=_safe_ratio(
            sum(lengths[size] for size in _SHORT_WORD_LENGTHS), len(words)
        ),
        top_word_share=_safe_ratio(
            max(frequencies.values(), default=1) - 1, len(words)
        ),
        repeated_word_share=_safe_ratio(len(words) - len(frequencies), len(words)),
        repeated_pair_share=_safe_ratio(pairs - len(set(zip(words, words[1:]))), pairs),
        repeated_line_share=_safe_ratio(len(lines) - len(set(lines)), len(lines)),
        unfinished_line_share=_safe_ratio(
            sum(line[-1] not in b'.?!"' for line in lines), len(lines)
        ),
        upper_case_share=_safe_ratio(count_of(b"U"), count_of(b"U") + count_of(b"l")),
        digit_share=_safe_ratio(count_of(b"9"), visible),
        punctuation_share=_safe_ratio(count_of(b"."), visible),
        exclamation_share=_safe_ratio(count_of(b"!"), visible),
        symbol_share=_safe_ratio(count_of(b"#"), visible),
    )


def text_statistics(text: str = "text") -> Column:
    """``TextStatistics`` as a struct column; all zero for a null or empty text."""
    fields = ", ".join(f"{name} double" for name in TextStatistics._fields)
    return make_row_udf(measure_text, fields)(text_bytes(text))


@dataclass(frozen=True)
class QualityClassifier:
    """Scores documents from 0 to 1, and accepts those that reach the ``threshold``.

    Scoring is one scan without a shuffle. Each row is scored alone, whatever its id, and a null
    text is scored like an empty one.
    """

    model: RuleEnsemble
    threshold: float = 0.7

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        *,
        label: str = "quality",
        max_examples: int = 20_000,
        learner: RuleLearner = RuleLearner(),
        threshold: float = 0.7,
    ) -> "QualityClassifier":
        """Learn from at most ``max_examples`` labelled documents, chosen by a hash of their id.

        ``labels`` has ``doc_id`` and the column ``label``. Labels other than 0 and 1, labels
        without a document and ids with both labels are ignored; repeated rows count once. If no
        label is left, every document is accepted.
        """
        agreed = (
            labels.select("doc_id", col(label).cast("int").alias("label"))
            .filter(col("label").isin(0, 1))
            .groupBy("doc_id")
            .agg(F.min("label").alias("label"), F.max("label").alias("highest"))
            .filter("label = highest")
            .join(docs.select("doc_id"), "doc_id", "left_semi")
        )
        shuffled = (xxhash64("doc_id"), "doc_id")
        chosen = broadcast(agreed.orderBy(*shuffled).limit(max_examples))
        examples = (
            docs.select("doc_id", "text")
            .join(chosen, "doc_id")
            .select("doc_id", "label", text_statistics().alias("statistics"))
            .distinct()
            .orderBy(*shuffled, "statistics")
            .limit(max_examples)
            .select("label", "statistics.*")
            .toArrow()
        )
        values = np.column_stack(
            [examples[name].to_numpy() for name in TextStatistics._fields]
        )
        model = learner.fit(
            TextStatistics._fields, values, examples["label"].to_numpy()
        )
        return cls(model, threshold)

    def report(self, docs: DataFrame) -> DataFrame:
        """Per row: ``doc_id``, its ``score`` and the ``predicted`` label."""
        scored = self._with_score(docs, col("doc_id"))
        return scored.withColumn(
            "predicted", (col("score") >= self.threshold).cast("int")
        )

    def keep(self, docs: DataFrame) -> DataFrame:
        """The documents that are accepted."""
        scored = self._with_score(docs, struct("*").alias("row"))
        return scored.filter(col("score") >= self.threshold).select("row.*")

    def _with_score(self, docs: DataFrame, carried: Column) -> DataFrame:
        # A generator keeps the statistics from being copied into each condition of each rule.
        measured = docs.select(
            carried, explode(array(text_statistics())).alias("statistics")
        )
        score = self.model.probability(col("statistics"))
        return measured.withColumn("score", score).drop("statistics")

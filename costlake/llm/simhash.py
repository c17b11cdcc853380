"""Near-duplicate detection with SimHash fingerprints and Golay-code fuzzy hashing.

A fingerprint is split into three segments. If two fingerprints differ in at most two bits, then by
the pigeonhole principle one segment is equal while the next, cyclically, differs in at most one
bit. Each join key is therefore one exact segment followed by a fuzzy key of the next (see
``golay``), giving about 16 keys of 33 effective bits per fingerprint. Fingerprints that share a key
are joined and their Hamming distance is verified. For three bits, both segments of a key are fuzzy.

Identical fingerprints are collapsed into one node up front, so exact duplicates add no comparisons.
There are no false negatives.
"""

from dataclasses import dataclass
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_distinct,
    bit_and,
    bit_count,
    bit_or,
    coalesce,
    col,
    count,
    explode,
    expr,
    lit,
    lower,
    lpad,
    struct,
    when,
)
from xxhash import xxh64_intdigest

from costlake.llm import golay
from costlake.llm.components import connected_components
from costlake.llm.documents import (
    DOC_KEY,
    make_batch_udf,
    with_doc_key,
    doc_key_columns,
    make_row_udf,
    checkpoint_step,
    text_bytes,
)
from costlake.storage import release

# The bit offset and width of each segment.
_SEGMENTS = ((0, 21), (21, 21), (42, 22))
_SHINGLE_BATCH_SIZE = 1 << 15


@dataclass(frozen=True)
class SimHash:
    """Clusters documents into connected components by the Hamming distance of their fingerprints.

    Words are split on ASCII whitespace and A-Z is lowercased. A text shorter than one shingle is
    treated as a single shingle. A null text or one without words has fingerprint zero and is
    matched like any other. Rows with a null id are included, but a cluster's id is null only if
    all of its ids are null.

    Attributes:
        shingle_words: Number of words per shingle. Every occurrence of a shingle is counted.
        max_distance: Maximum Hamming distance between matching fingerprints, up to 3.
        seed: Seed for each shingle's XXH64 hash. Fingerprint bits are set by strict majority vote.
        max_bucket: Maximum number of fingerprints per key to compare with a self-join. Larger
            buckets are connected in linear time instead; the result is the same.
    """

    shingle_words: int = 3
    max_distance: int = 2
    seed: int = 42
    max_bucket: int = 32

    def __post_init__(self):
        if self.shingle_words < 1 or not 0 <= self.max_distance <= 3:
            raise ValueError(
                "shingle_words must be positive and max_distance from 0 to 3"
            )

    def fingerprint(self, text_col: str = "text") -> Column:
        """Compute the 64-bit fingerprint of a text column, as a signed integer."""
        return make_row_udf(self._fingerprint, "long")(text_bytes(text_col))

    def report(self, docs: DataFrame) -> DataFrame:
        """Return each row's ``doc_id``, hex ``fingerprint`` and the lowest id in its cluster."""
        fingerprints = self._fingerprints(docs)
        return fingerprints.join(self._leaders(fingerprints), "bits", "left").select(
            "doc_id",
            lower(lpad(F.hex("bits"), 16, "0")).alias("fingerprint"),
            coalesce("leader.doc_id", "doc_id").alias("component_id"),
        )

    def keep_first(self, docs: DataFrame) -> DataFrame:
        """Deduplicate to exactly one row per cluster, by lowest id, even if rows or ids repeat."""
        fingerprints = self._fingerprints(docs)
        representatives = self._leaders(fingerprints)
        is_duplicate = (col("doc") != col("leader.doc")) | (
            col("variant") != col("leader.variant")
        )
        duplicate_keys = checkpoint_step(
            fingerprints.join(representatives, "bits")
            .filter(is_duplicate)
            .select(*DOC_KEY)
            .distinct(),
            "near-copies",
        )
        release(fingerprints, representatives)
        unique_docs = with_doc_key(docs).dropDuplicates(DOC_KEY)
        return unique_docs.join(duplicate_keys, DOC_KEY, "left_anti").select("row.*")

    def components(self, fingerprints: DataFrame) -> DataFrame:
        """Return the ``component`` of each ``node``, a distinct ``bits`` value with a near match."""
        keys = array_distinct(make_batch_udf(self._keys, "array<long>")("bits"))
        keyed = fingerprints.select("bits", explode(keys).alias("key"))
        varying_bits = bit_or("bits").bitwiseXOR(bit_and("bits"))
        bucket_stats = keyed.groupBy("key").agg(
            count("*").alias("size"), varying_bits.alias("varying")
        )
        buckets = checkpoint_step(bucket_stats.filter("size > 1"), "buckets")
        members = checkpoint_step(keyed.join(buckets, "key"), "bucket-members")
        is_oversized = col("size") > self.max_bucket
        verified_edges = self._join_and_verify(members.filter(~is_oversized))
        edges = verified_edges.union(self._meet_halfway(members.filter(is_oversized)))
        components = connected_components(edges)
        release(buckets, members)
        return components

    def _fingerprints(self, docs: DataFrame) -> DataFrame:
        fingerprints = docs.select(
            *doc_key_columns(), "doc_id", self.fingerprint().alias("bits")
        )
        return checkpoint_step(fingerprints, "fingerprints")

    def _leaders(self, fingerprints: DataFrame) -> DataFrame:
        """Map each ``bits`` value in a multi-row cluster to the cluster's first document."""
        first_doc = F.min(struct(*DOC_KEY, "doc_id")).alias("leader")
        nodes = checkpoint_step(
            fingerprints.groupBy("bits").agg(first_doc, count("*").alias("copies")),
            "nodes",
        )
        components = self.components(nodes)
        clustered_nodes = checkpoint_step(
            nodes.join(components.withColumnRenamed("node", "bits"), "bits", "left")
            .filter("copies > 1 OR component IS NOT NULL")
            .select("bits", "leader", coalesce("component", "bits").alias("component")),
            "groups",
        )
        first_per_cluster = checkpoint_step(
            clustered_nodes.groupBy("component").agg(F.min("leader").alias("leader")),
            "group-firsts",
        )
        representatives = checkpoint_step(
            clustered_nodes.drop("leader")
            .join(first_per_cluster, "component")
            .select("bits", "leader"),
            "leaders",
        )
        release(nodes, components, clustered_nodes, first_per_cluster)
        return representatives

    def _fingerprint(self, data: bytes) -> int:
        words = data.lower().split()
        width = min(self.shingle_words, len(words))
        shingles = map(
            b" ".join, zip(*(islice(words, offset, None) for offset in range(width)))
        )
        hashes = map(xxh64_intdigest, shingles, repeat(self.seed))
        votes = np.zeros(64, np.int64)
        while len(batch := np.fromiter(islice(hashes, _SHINGLE_BATCH_SIZE), "<u8")):
            bits = np.unpackbits(batch.view(np.uint8)).reshape(-1, 64)
            votes += 2 * bits.sum(axis=0, dtype=np.uint16).astype(np.int64) - len(batch)
        return int(np.packbits(votes > 0).view("<i8")[0])

    def _keys(self, fingerprints: pa.Array) -> pa.Array:
        bits = fingerprints.to_numpy()
        segments = [bits >> shift & ((1 << width) - 1) for shift, width in _SEGMENTS]
        fuzzy = [golay.fuzzy_keys(segment) for segment in segments]
        prefixes = (
            fuzzy
            if self.max_distance == 3
            else [segment[:, None] for segment in segments]
        )
        keys = np.hstack(
            [
                (index << golay.KEY_BITS | prefix[:, :, None]) << golay.KEY_BITS
                | suffix[:, None, :]
                for index, (prefix, suffix) in enumerate(
                    zip(prefixes, fuzzy[1:] + fuzzy[:1])
                )
            ]
        )
        offsets = np.arange(len(bits) + 1, dtype=np.int32) * (
            keys.shape[1] * keys.shape[2]
        )
        return pa.ListArray.from_arrays(offsets, keys.ravel())

    def _join_and_verify(self, members: DataFrame) -> DataFrame:
        left, right = (
            members.select("key", col("bits").alias(side)) for side in ("left", "right")
        )
        is_match = bit_count(col("left").bitwiseXOR(col("right"))) <= self.max_distance
        pairs = left.join(right, "key").filter((col("left") < col("right")) & is_match)
        return pairs.select("left", "right")

    def _meet_halfway(self, members: DataFrame) -> DataFrame:
        """Build edges for oversized buckets with a meet-in-the-middle search, avoiding a self-join.

        Each fingerprint probes all values within half of ``max_distance``, rounded up, flipping
        only bits that vary in its buckets. Matching fingerprints always probe a common value. A
        fingerprint within half the distance, rounded down, of that value matches all others that
        probe it, so it serves as their hub. The components are the same as with pairwise edges.
        """
        probes = members.groupBy("bits").agg(bit_or("varying").alias("varying"))
        probes = probes.withColumn("value", col("bits"))
        flip_masks = expr(
            "filter(transform(sequence(0, 63), i -> varying & shiftleft(1L, i)), bit -> bit != 0)"
        )
        for _ in range((self.max_distance + 1) // 2):
            probes = probes.withColumn(
                "flip", explode(array_append(flip_masks, lit(0)))
            )
            value = col("value").bitwiseXOR(col("flip"))
            probes = probes.select("bits", "varying", value.alias("value"))
        is_hub_candidate = (
            bit_count(col("bits").bitwiseXOR(col("value"))) <= self.max_distance // 2
        )
        hub = F.min(when(is_hub_candidate, col("bits"))).over(
            Window.partitionBy("value")
        )
        edges = probes.select(hub.alias("left"), col("bits").alias("right"))
        return edges.filter(col("left") != col("right"))

"""MinHash signatures of shingle sets and candidate generation with an LSH forest.

Each tree in the forest (Bawa, Condie and Ganesan, 2005) assigns a document a *label*: eight
one-byte MinHash values packed into an integer. Sorting by label flattens the tree, so labels with
the longest common prefixes are adjacent.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stockval.llm import ragged
from stockval.llm.frames import compute_text_columns
from stockval.llm.shingles import set_digests, shingle_sets
from stockval.llm.words import combine_hashes, mix64

LABEL_SYMBOLS = 8
# Documents whose labels share a prefix of this many symbols form a *region* (an LSH bucket).
REGION_DEPTH = 5
# Per-document cap on lower-id candidates that it collides with only in dense regions.
DENSE_REGION_NEIGHBOURS = 2

_SIGNATURE_SCHEMA = "n_shingles long, digest array<long>, labels array<long>"


def required_tree_count(similarity: float, miss_rate: float) -> int:
    """Return the tree count at which sets this similar share a region with probability ``1 - miss_rate``."""
    tree_miss_rate = 1 - similarity**REGION_DEPTH
    return math.ceil(math.log(miss_rate, tree_miss_rate)) if tree_miss_rate else 1


def label_distance(left: Column | str, right: Column | str) -> Column:
    """Return the Hamming distance between two documents' labels, summed over all trees."""
    distances = F.zip_with(left, right, lambda a, b: F.bit_count(a.bitwiseXOR(b)))
    return F.aggregate(distances, F.lit(0), lambda acc, bits: acc + bits)


def distance_limit(similarity: float, trees: int, miss_rate: float) -> int:
    """Return the ``label_distance`` that sets this similar exceed with probability at most ``miss_rate``."""
    symbol_pmf = (1 - similarity) * np.array(
        [math.comb(8, bits) / 256 for bits in range(9)]
    )
    symbol_pmf[0] += similarity
    distance_pmf = np.polynomial.polynomial.polypow(symbol_pmf, trees * LABEL_SYMBOLS)
    return int(np.count_nonzero(np.cumsum(distance_pmf[::-1]) > miss_rate)) - 1


def with_signatures(documents: DataFrame, shingle_words: int, trees: int) -> DataFrame:
    """Replace ``text`` with its shingle set's size ``n_shingles``, 128-bit ``digest`` and ``labels``."""
    seeds = np.arange(1, trees * LABEL_SYMBOLS + 1, dtype=np.uint64)
    multipliers = mix64(seeds).astype(np.uint32) | 1

    def compute_signatures(texts: pa.Array) -> dict[str, object]:
        shingles, offsets = shingle_sets(texts, shingle_words)
        hashes = shingles.astype(np.uint32) | 1
        non_empty = np.flatnonzero(np.diff(offsets))
        starts = offsets[non_empty]
        permuted = np.empty_like(hashes)
        min_hashes = np.zeros((len(texts), len(multipliers)), np.uint64)
        for symbol, multiplier in enumerate(multipliers):
            np.multiply(hashes, multiplier, out=permuted)
            min_hashes[non_empty, symbol] = np.minimum.reduceat(permuted, starts)
        return {
            "n_shingles": np.diff(offsets),
            "digest": set_digests(shingles, offsets),
            "labels": ragged.matrix_to_arrow(
                mix64(min_hashes).astype(np.uint8).view(np.int64)
            ),
        }

    return documents.withColumns(
        compute_text_columns(F.col("text"), _SIGNATURE_SCHEMA, compute_signatures)
    ).drop("text")


def find_candidate_pairs(signatures: DataFrame, leaf_size: int) -> DataFrame:
    """Return candidate pairs ``(a, b)`` with ``a < b``, and dense region members ``(a, crowd)``.

    Each document's prefix is extended from its region until at most ``leaf_size`` documents share
    it. Those documents and its neighbours in sort order are its candidates. A region that is split,
    either by prefix extension or by a batch boundary, is reported as *dense*, with its id in
    ``crowd``. Dense regions need an exact search anyway, so only their pairs with the longest
    common prefixes are kept.
    """
    sort_keys = ("tree", "label", "doc_id")

    def generate_candidates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from _iter_candidate_batches(
                *(batch[name].to_numpy() for name in sort_keys), leaf_size
            )

    candidates = (
        signatures.select("doc_id", F.posexplode("labels").alias("tree", "label"))
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .mapInArrow(
            generate_candidates,
            "a long, b long, crowd long, depth long, crowded boolean",
        )
        .groupBy("a", "b", "crowd")
        .agg(F.sum("depth").alias("depth"), F.bool_and("crowded").alias("crowded"))
    )
    depth_window = Window.partitionBy(F.coalesce("b", "a")).orderBy(
        F.desc("depth"), "a"
    )
    return (
        candidates.withColumn("choice", F.row_number().over(depth_window))
        .filter(f"b IS NULL OR NOT crowded OR choice <= {DENSE_REGION_NEIGHBOURS}")
        .select("a", "b", "crowd")
    )


def _iter_candidate_batches(
    tree: np.ndarray, label: np.ndarray, doc_id: np.ndarray, leaf_size: int
) -> Iterator[pa.RecordBatch]:
    def get_prefix(depth: int) -> np.ndarray:
        return label >> (8 * (LABEL_SYMBOLS - depth))

    row_idx = np.arange(len(label))
    leaf_end = row_idx + 2
    for depth in range(LABEL_SYMBOLS, REGION_DEPTH - 1, -1):
        node_offsets = ragged.find_run_offsets(tree, get_prefix(depth))
        start, end = (
            np.repeat(bound, np.diff(node_offsets))
            for bound in (node_offsets[:-1], node_offsets[1:])
        )
        leaf_end = np.where(
            end - start <= leaf_size, np.maximum(end, leaf_end), leaf_end
        )
    is_dense = (end - start > leaf_size) | (start == 0) | (end == len(row_idx))

    pair_counts = np.minimum(leaf_end, end) - row_idx - 1
    left = np.repeat(row_idx, pair_counts)
    right = ragged.concat_ranges(row_idx + 1, pair_counts)
    pairs = {
        "a": np.minimum(doc_id[left], doc_id[right]),
        "b": np.maximum(doc_id[left], doc_id[right]),
        "crowd": pa.nulls(len(left), pa.int64()),
        "depth": sum(
            get_prefix(d + 1)[left] == get_prefix(d + 1)[right]
            for d in range(LABEL_SYMBOLS)
        ),
        "crowded": is_dense[left],
    }
    yield pa.record_batch(pairs)

    region_id = combine_hashes(
        tree.astype(np.uint64), get_prefix(REGION_DEPTH).astype(np.uint64)
    ).view(np.int64)
    nulls = pa.nulls(len(row_idx), pa.int64())
    members = {
        "a": doc_id,
        "b": nulls,
        "crowd": region_id,
        "depth": nulls,
        "crowded": is_dense,
    }
    yield pa.record_batch(members).filter(is_dense)

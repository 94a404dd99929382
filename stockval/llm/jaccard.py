"""Exact self-join of documents on the Jaccard similarity of their word n-grams.

The join uses prefix filtering: with all shingles in a global order, two similar sets must share a
shingle among their first few, the *prefix*. This holds for any ordering, so a candidate pair is
verified only if its prefixes overlap under each of several orderings (Rong et al., 2013).

1. Deduplicate identical shingle sets, keeping the first document as the representative.
2. Filter on hash order first, since it needs no frequency statistics. A set whose prefix consists
   almost entirely of shingles found in no other prefix cannot have a match. This prunes most of a
   corpus using only a quarter of its shingles.
3. Join the remaining sets under orderings that put rare shingles first (see ``prefix_join``).
"""

from __future__ import annotations

from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockval.llm import ragged
from stockval.llm.frames import compute_text_columns, select_documents
from stockval.llm.prefix_join import BLOCK_SETS, ORDERS, PrefixJoin
from stockval.llm.shingles import (
    exact_threshold,
    set_digests,
    shingle_sets,
    with_shingles,
)
from stockval.operators.components import connected_components, with_component_id
from stockval.operators.rows import prepare_skewed_lookup, broadcast_if_small
from stockval.sources.scratch import leaves_only_result, materialize

# Extend the hash-order prefix by this fraction of the minimum overlap. Matching sets must then
# share that many prefix shingles, so a common sentence or two is not enough to pass the filter.
PREFIX_EXTENSION = Fraction(1, 12)


@leaves_only_result
def jaccard_groups(
    documents: DataFrame,
    *,
    shingle_words: int = 5,
    threshold: float = 0.8,
    orders: int = ORDERS,
    block_sets: int = BLOCK_SETS,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Group similar documents, returning ``doc_id``, ``n_shingles`` and ``component_id``.

    Texts are split on ASCII whitespace, with A to Z lowercased. Documents are linked if the Jaccard
    similarity of their word shingles is at least ``threshold``, and ``component_id`` is the
    smallest id in the connected component. The result is exact, although documents that are already
    connected are not compared. ``orders`` and ``block_sets`` only affect performance.

    A text shorter than ``shingle_words`` produces one shingle. A null or blank text produces none
    and matches nothing. Long texts are processed in full, using about 100 bytes of memory per word.
    Rows with a null id are dropped. Rows with the same id are all returned in one component, which
    can be linked through any of their texts. Empty input yields empty output, and other columns are
    ignored.
    """
    texts = select_documents(documents, id_column, text_column)
    min_similarity = exact_threshold(threshold)
    screened = _screen_candidates(texts, shingle_words, min_similarity)
    prefix_join = PrefixJoin(
        _build_candidate_sets(texts, screened, shingle_words),
        min_similarity,
        orders,
        block_sets,
    )
    edges = prefix_join.connecting_links().union(screened.select("doc_id", "original"))
    grouped = with_component_id(
        screened, connected_components(edges), "doc_id", "component_id"
    )
    return grouped.select("doc_id", "n_shingles", "component_id")


@leaves_only_result
def jaccard_pairs(
    documents: DataFrame,
    *,
    shingle_words: int = 5,
    threshold: float = 0.8,
    orders: int = ORDERS,
    block_sets: int = BLOCK_SETS,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return the edges of ``jaccard_groups`` as id pairs ``a < b`` with their ``similarity``.

    A document with a duplicate shingle set is paired only with the first document that has that
    set. All matches between distinct sets are returned, so a large group of near duplicates
    produces a very large output. If an id has multiple texts, the highest similarity is used.
    """
    texts = select_documents(documents, id_column, text_column)
    min_similarity = exact_threshold(threshold)
    screened = _screen_candidates(texts, shingle_words, min_similarity)
    prefix_join = PrefixJoin(
        _build_candidate_sets(texts, screened, shingle_words),
        min_similarity,
        orders,
        block_sets,
    )
    duplicate_pairs = screened.filter("original < doc_id").select(
        "original", "doc_id", F.lit(1.0)
    )
    edges = prefix_join.all_links().union(duplicate_pairs)
    return edges.groupBy("a", "b").agg(F.max("similarity").alias("similarity"))


@leaves_only_result
def _screen_candidates(texts: DataFrame, width: int, threshold: Fraction) -> DataFrame:
    """Identify duplicate shingle sets and apply the hash-order prefix filter.

    Each row gets ``n_shingles``, ``original`` (the smallest id with the same set) and ``suspect``
    (whether it is a candidate for the similarity join).
    """
    prefixes = _with_hash_prefix(texts, width, threshold)
    prefixes = materialize(prefixes.withColumn("row", F.monotonically_increasing_id()))
    by_digest = prefixes.filter("n_shingles > 0").groupBy("digest")
    by_digest = by_digest.agg(
        F.min(F.struct("doc_id", "row")).alias("first"), F.count("*").alias("rows")
    )
    duplicates = materialize(
        prefixes.join(prepare_skewed_lookup(by_digest.filter("rows > 1")), "digest")
        .filter("row != first.row")
        .selectExpr("row", "first.doc_id AS original")
    )
    unshared_counts = (
        prefixes.join(broadcast_if_small(duplicates), "row", "left_anti")
        .select("row", F.explode("prefix").alias("shingle"))
        .groupBy("shingle")
        .agg(F.min("row").alias("row"), F.count("*").alias("holders"))
        .filter("holders = 1")
        .groupBy("row")
        .agg(F.count("*").alias("unshared"))
    )
    return (
        prefixes.join(duplicates, "row", "left")
        .join(unshared_counts, "row", "left")
        .selectExpr(
            "doc_id",
            "n_shingles",
            "coalesce(original, doc_id) AS original",
            "n_shingles > 0 AND original IS NULL AND coalesce(unshared, 0) <= allowance AS suspect",
        )
    )


def _with_hash_prefix(texts: DataFrame, width: int, threshold: Fraction) -> DataFrame:
    """Replace ``text`` with the size, digest and hash-order ``prefix`` of its shingle set.

    ``allowance`` is the maximum number of prefix shingles that a matching set's prefix may lack.
    """

    def multiply_ceil(counts: np.ndarray, fraction: Fraction) -> np.ndarray:
        return -(-counts * fraction.numerator // fraction.denominator)

    def get_extension_lengths(sizes: np.ndarray) -> np.ndarray:
        return multiply_ceil(sizes, threshold * PREFIX_EXTENSION)

    def compute_prefixes(block: pa.Array) -> dict[str, object]:
        shingles, offsets = shingle_sets(block, width)
        sizes = np.diff(offsets)
        min_overlap = multiply_ceil(sizes, threshold)
        prefix_lengths = sizes - min_overlap + get_extension_lengths(sizes)
        prefixes = shingles[ragged.concat_ranges(offsets[:-1], prefix_lengths)].view(
            np.int64
        )
        return {
            "n_shingles": sizes,
            "digest": set_digests(shingles, offsets),
            "prefix": ragged.to_arrow(
                prefixes, ragged.lengths_to_offsets(prefix_lengths)
            ),
            # The smallest possible matching set gives a lower bound on the extension length.
            "allowance": prefix_lengths - get_extension_lengths(min_overlap),
        }

    schema = "n_shingles long, digest array<long>, prefix array<long>, allowance long"
    return texts.withColumns(
        compute_text_columns(F.col("text"), schema, compute_prefixes)
    ).drop("text")


def _build_candidate_sets(
    texts: DataFrame, screened: DataFrame, width: int
) -> DataFrame:
    candidate_ids = broadcast_if_small(screened.filter("suspect").select("doc_id"))
    return with_shingles(
        texts.join(candidate_ids, "doc_id", "left_semi"), width
    ).distinct()

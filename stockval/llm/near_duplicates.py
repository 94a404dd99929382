"""Group near-duplicate documents using a MinHash LSH forest.

1. Deduplicate documents with identical shingle sets, keeping the smallest id as the representative.
2. Generate a bounded number of candidates per representative with the LSH forest (``minhash``).
3. Verify candidate pairs on their full shingle sets, closest first. Pairs that are already
   connected are skipped, so the cost of a group scales with its size rather than its pair count.
4. Run an exact similarity join (``prefix_join``) on dense regions that are still not connected.
   These regions come from near duplicates or a shared template and are too large to search pairwise.
"""

from __future__ import annotations

from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stockval.llm import minhash
from stockval.llm.frames import select_documents
from stockval.llm.prefix_join import PrefixJoin
from stockval.llm.shingles import exact_threshold, with_shingles
from stockval.operators.components import connected_components, with_component_id
from stockval.operators.rows import prepare_skewed_lookup, broadcast_if_small, semi_join
from stockval.sources.scratch import leaves_only_result, materialize

# Number of closest candidates to verify per component before verifying the remaining pairs.
TOP_CANDIDATES = 2


@leaves_only_result
def near_duplicate_groups(
    documents: DataFrame,
    *,
    shingle_words: int = 5,
    threshold: float = 0.8,
    miss_rate: float = 1e-6,
    leaf_size: int = 16,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Group near duplicates, returning ``doc_id``, ``n_shingles``, ``component_id`` and ``kept``.

    Text is split on ASCII whitespace and ASCII letters are lowercased. Two documents are linked if
    the Jaccard similarity of their word shingles is at least ``threshold``. ``component_id`` is the
    smallest id in the connected component, and that document is marked ``kept``. There are no false
    positives, and a pair exactly at the threshold is missed with probability at most ``miss_rate``.

    A text shorter than ``shingle_words`` forms one shingle. A null or blank text has no shingles and
    matches nothing. Very long texts are processed in full, using about 100 bytes of memory per word.
    Rows with a null id are dropped. Rows with the same id are all returned in one component, and any
    of their texts can create a link. Empty input gives empty output. Other columns are ignored.
    """
    texts = select_documents(documents, id_column, text_column)
    min_similarity = exact_threshold(threshold)
    trees = minhash.required_tree_count(threshold, miss_rate / 2)
    signatures = materialize(minhash.with_signatures(texts, shingle_words, trees))
    non_empty = signatures.filter("n_shingles > 0")
    representatives = materialize(
        non_empty.groupBy("digest", "n_shingles", "labels").agg(
            F.min("doc_id").alias("doc_id")
        )
    )
    candidate_filter = _CandidateFilter(
        representatives,
        min_similarity,
        minhash.distance_limit(threshold, trees, miss_rate / 2),
    )

    candidates = materialize(minhash.find_candidate_pairs(representatives, leaf_size))
    pairs = materialize(candidate_filter.plausible(candidates.filter("b IS NOT NULL")))
    region_members = candidates.filter("b IS NULL").selectExpr("crowd", "a AS doc_id")
    candidate_texts = _filter_by_ids(
        texts, _ids(pairs).union(region_members.select("doc_id"))
    )
    # Deduplicate so a pair is not compared once for every combination of its duplicate rows.
    shingle_sets = materialize(with_shingles(candidate_texts, shingle_words).distinct())

    components = pairs.selectExpr("a AS node", "b AS root").limit(0)
    components = _merge_components(
        components,
        _select_top_candidates(_filter_unconnected_pairs(pairs, components)),
        shingle_sets,
        min_similarity,
    )
    if not (
        unresolved_ids := materialize(
            _get_unresolved_region_members(region_members, components)
        )
    ).isEmpty():
        components = PrefixJoin(
            _filter_by_ids(shingle_sets, unresolved_ids), min_similarity
        ).connecting_links(components)
    components = _merge_components(
        components,
        _filter_unconnected_pairs(pairs, components),
        shingle_sets,
        min_similarity,
    )

    root_lookup = prepare_skewed_lookup(
        representatives.selectExpr("digest", "doc_id AS root")
    )
    duplicate_edges = non_empty.join(root_lookup, "digest").select("doc_id", "root")
    components = connected_components(components.union(duplicate_edges))
    return with_component_id(
        signatures, components, "doc_id", "component_id"
    ).selectExpr(
        "doc_id", "n_shingles", "component_id", "doc_id = component_id AS kept"
    )


@dataclass(frozen=True)
class _CandidateFilter:
    """Prunes candidate pairs by set size and label distance before their shingle sets are joined."""

    signatures: DataFrame
    threshold: Fraction
    distance_limit: int

    def plausible(self, pairs: DataFrame) -> DataFrame:
        size_columns = ("n_shingles_a", "n_shingles_b")
        return (
            _with_pair_columns(
                pairs.select("a", "b"), self.signatures, "n_shingles", "labels"
            )
            .filter(
                _meets_threshold(
                    F.least(*size_columns), self.threshold, F.greatest(*size_columns)
                )
            )
            .select(
                "a",
                "b",
                minhash.label_distance("labels_a", "labels_b").alias("distance"),
            )
            .filter(F.col("distance") <= self.distance_limit)
        )


def _with_pair_columns(
    pairs: DataFrame, documents: DataFrame, *columns: str
) -> DataFrame:
    """Join ``columns`` from both documents of each pair, suffixed with ``_a`` and ``_b``."""
    for side in "ab":
        renamed = (f"{name} AS {name}_{side}" for name in columns)
        pairs = pairs.join(documents.selectExpr(f"doc_id AS {side}", *renamed), side)
    return pairs


def _ids(pairs: DataFrame) -> DataFrame:
    return pairs.select(F.explode(F.array("a", "b")).alias("doc_id"))


def _filter_by_ids(df: DataFrame, ids: DataFrame) -> DataFrame:
    return df.join(broadcast_if_small(ids.distinct()), "doc_id", "left_semi")


def _filter_unconnected_pairs(pairs: DataFrame, components: DataFrame) -> DataFrame:
    """Return the pairs whose documents are in different components."""
    for side in "ab":
        pairs = with_component_id(pairs, components, side, f"component_{side}")
    return pairs.filter("component_a != component_b")


def _get_unresolved_region_members(
    members: DataFrame, components: DataFrame
) -> DataFrame:
    """Return the ids of documents in dense regions that still span multiple components."""
    members = with_component_id(members, components, "doc_id", "component")
    regions = members.groupBy("crowd").agg(
        F.expr("min(component) != max(component) AS mixed")
    )
    return (
        semi_join(members, regions.filter("mixed"), ["crowd"])
        .select("doc_id")
        .distinct()
    )


def _select_top_candidates(unconnected_pairs: DataFrame) -> DataFrame:
    distance_window = Window.partitionBy("chooser").orderBy("distance", "a", "b")
    return (
        unconnected_pairs.withColumn(
            "chooser", F.explode(F.array("component_a", "component_b"))
        )
        .withColumn("choice", F.row_number().over(distance_window))
        .filter(F.col("choice") <= TOP_CANDIDATES)
    )


def _merge_components(
    components: DataFrame,
    pairs: DataFrame,
    shingle_sets: DataFrame,
    threshold: Fraction,
) -> DataFrame:
    """Merge ``components`` linked by ``pairs`` whose exact Jaccard similarity meets ``threshold``."""
    pairs = materialize(pairs.select("a", "b").distinct())
    if pairs.isEmpty():
        return components
    overlap = F.size(F.array_intersect("shingles_a", "shingles_b"))
    total_size = F.size("shingles_a").cast("long") + F.size("shingles_b")
    is_similar = _meets_threshold(overlap, threshold / (1 + threshold), total_size)
    edges = _with_pair_columns(
        pairs, _filter_by_ids(shingle_sets, _ids(pairs)), "shingles"
    ).filter(is_similar)
    return connected_components(components.union(edges.select("a", "b")))


def _meets_threshold(count: Column, threshold: Fraction, total: Column) -> Column:
    """Check ``count >= threshold * total`` using integer arithmetic."""
    return (
        count.cast("long") * threshold.denominator
        >= total.cast("long") * threshold.numerator
    )

"""Approximate maximum inner product search (MIPS) using an LSH forest.

Each tree hashes every vector once to a binary hash code, with one bit per random hyperplane. A tree
is the sorted array of these codes, range-partitioned into *cells* of bounded size that are spread
across tasks. A prefix is a range in that array, so a query is routed only to its prefixes' cells.

A query first scores the rows around its longest prefix match in each tree. It then shortens its
prefixes in all trees by a few bits per round, and stops once any row better than its k-th best
would have been found with the requested probability (Aumueller et al., 2019). Queries in clusters
therefore stop at long prefixes, and the recall guarantee holds for any data without tuning. If the
prefixes of all trees together would cover more than one full tree, one tree is fully scanned instead.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stockval.llm import ragged
from stockval.llm.frames import column
from stockval.llm.tree_cells import HIT_LIST_TYPE, HITS_SCHEMA, search_cells
from stockval.operators.rows import hash_bucket, union_all
from stockval.sources.scratch import leaves_only_result, materialize

# Key layout: tree index, hash code, then a hash of the id so equal codes can be split across cells.
STRING_BITS, TIE_BITS = 36, 20
MAX_TREES = 2 ** (63 - STRING_BITS - TIE_BITS) - 1
LEVELS_PER_ROUND = 6

# Limits the number of broadcast cell boundaries and cell ids. Past this limit, cells get larger.
MAX_CELLS = 2**20
# A small corpus uses smaller cells, down to this size, to keep all cores busy.
MIN_CELL_ROWS = 4096
_SAMPLES_PER_CELL = 8


class PrefixForest:
    """LSH forest index over ``corpus``, which must have distinct rows of ``id`` and valid ``vector``."""

    def __init__(
        self, corpus: DataFrame, trees: int, cell_rows: int, seed: int
    ) -> None:
        if not 1 <= trees <= MAX_TREES:
            raise ValueError(f"a forest has 1 to {MAX_TREES} trees")
        self._trees, self._seed = trees, seed
        self._rows, self._radius = (
            corpus.agg(F.count("*"), F.max(_norm())).fillna(1.0).first()
        )
        hashed = corpus.withColumn("strings", self._strings(self._radius))
        keys = F.transform(
            "strings", lambda code: code + hash_bucket(2**TIE_BITS, "id")
        )
        # Store each row's per-tree keys as ``low``, treating each as the start of its own range.
        self._hashed = materialize(hashed.select("id", "vector", keys.alias("low")))
        self._cuts = corpus.sparkSession.sparkContext.broadcast(
            self._cut_points(cell_rows)
        )

    def search(self, queries: DataFrame, k: int, recall: float) -> DataFrame:
        """Return each query row's ``id``, ranked top-k hits (``best``) and count of rows ``scored``."""
        pending = materialize(
            queries.withColumn("strings", self._strings(radius=0.0)).selectExpr(
                "*",
                "monotonically_increasing_id() AS query",
                f"{STRING_BITS + 1} AS depth",
                f"{STRING_BITS + 1} AS next_depth",
                f"CAST(array() AS {HIT_LIST_TYPE}) AS best",
                "0L AS scored",
            )
        )
        finished = [pending.limit(0)]
        while not pending.isEmpty():
            searched = materialize(
                self._with_next_depth(self._round(pending, k), k, recall)
            )
            finished.append(searched.filter("next_depth IS NULL"))
            pending = searched.filter("next_depth IS NOT NULL")
        return union_all(finished).select("id", "best", "scored")

    def _round(self, queries: DataFrame, k: int) -> DataFrame:
        """Search each query's prefixes of ``next_depth`` bits, and merge the hits into ``best``."""
        suffix_bits = f"{STRING_BITS + TIE_BITS} - next_depth"
        probes = (
            queries.select("*", F.posexplode("strings").alias("tree", "string"))
            .filter("next_depth > 0 OR tree = 0")
            .withColumn(
                "low",
                F.expr(f"shiftleft(shiftright(string, {suffix_bits}), {suffix_bits})"),
            )
            # An empty range requests the adjacent rows, which are the longest prefix matches.
            .withColumn(
                "high",
                F.expr(f"low + shiftleft(bigint(next_depth < depth), {suffix_bits})"),
            )
            .withColumn("ends", self._cells_of("array(low, greatest(low, high - 1))"))
            .withColumn("cell", F.expr("explode(sequence(ends[0], ends[1]))"))
            .withColumn(
                "floor", F.expr(f"coalesce(-get(best, {k - 1}).loss, double('-inf'))")
            )
            .select("cell", "id", "vector", "query", "low", "high", "floor")
        )
        entries = (
            self._hashed.withColumn("cell", self._cells_of("low"))
            .selectExpr("id", "vector", "inline(arrays_zip(low, cell))")
            .join(F.broadcast(probes.select("cell").distinct()), "cell", "left_semi")
        )
        partition_keys = ("cell", F.size("vector"))
        hits = (
            union_all([entries, probes])
            .repartition(*partition_keys)
            .sortWithinPartitions(*partition_keys, F.isnotnull("query"), "low", "high")
            .mapInArrow(lambda batches: search_cells(batches, k), HITS_SCHEMA)
        )
        # One query may get hits from many cells, so merge them with a salted two-stage aggregation.
        hits = hits.withColumn("share", F.expr("cell % 1024"))
        for group_keys in (["query", "share"], ["query"]):
            hits = hits.groupBy(*group_keys).agg(
                F.expr(
                    f"{_top_k_distinct_sql('flatten(collect_list(more))', k)} AS more"
                ),
                F.sum("seen").alias("seen"),
            )
        return (
            queries.join(hits, "query", "left")
            .withColumns(
                {
                    "best": F.expr(
                        _top_k_distinct_sql("coalesce(concat(best, more), best)", k)
                    ),
                    "scored": F.expr("scored + coalesce(seen, 0)"),
                    "depth": F.col("next_depth"),
                }
            )
            .select(*queries.columns)
        )

    def _with_next_depth(self, queries: DataFrame, k: int, recall: float) -> DataFrame:
        """Set ``next_depth``, or null once ``depth`` guarantees ``recall`` at the k-th best hit's angle."""
        kth_score = -F.get("best", k - 1)["loss"]
        cosine = F.coalesce(
            F.try_divide(kth_score, _norm() * self._radius), F.lit(-1.0)
        )
        collision_prob = (
            1
            - F.acos(F.greatest(F.lit(-0.99), F.least(cosine, F.lit(1 - 1e-9))))
            / math.pi
        )
        tree_recall = 1 - (1 - recall) ** (1 / self._trees)
        target_depth = F.least(
            F.floor(math.log(tree_recall) / F.ln(collision_prob)), F.lit(STRING_BITS)
        )
        # With uniformly distributed codes, longer prefixes match no more rows than round one scored.
        start_depth = F.least("depth", F.lit((self._rows // k).bit_length()))
        next_depth = F.greatest(target_depth, start_depth - LEVELS_PER_ROUND)
        next_depth = (
            F.when(F.pow(2, next_depth) > self._trees, next_depth)
            .otherwise(0)
            .cast("int")
        )
        return queries.withColumn(
            "next_depth", F.when(target_depth < F.col("depth"), next_depth)
        )

    def _strings(self, radius: float) -> Column:
        """Return the hash code of ``vector`` for each tree, packed in the key layout.

        An extra coordinate maps corpus vectors onto a sphere of ``radius``, where ranking by angle
        is equivalent to ranking by inner product. For queries, this coordinate is 0.
        """
        trees, seed = self._trees, self._seed

        @F.arrow_udf("array<long>")
        def hash_vectors(vectors: pa.Array) -> pa.Array:
            values, offsets = ragged.from_arrow(vectors)
            codes = np.empty((len(vectors), trees), np.int64)
            for dim in np.unique(np.diff(offsets)):
                indices = np.flatnonzero(np.diff(offsets) == dim)
                matrix = (
                    ragged.take(values, offsets, indices)[0]
                    .reshape(-1, dim)
                    .astype(np.float64)
                )
                extra_coord = np.sqrt(
                    np.maximum(radius**2 - np.square(matrix).sum(axis=1), 0)
                )
                augmented = np.column_stack([matrix, extra_coord])
                rng = np.random.default_rng(seed)
                for tree in range(trees):
                    sign_bits = (
                        augmented @ rng.standard_normal((dim + 1, STRING_BITS)) > 0
                    )
                    codes[indices, tree] = sign_bits @ 2.0 ** np.arange(STRING_BITS)
            return ragged.matrix_to_arrow(
                (np.arange(trees) << STRING_BITS | codes) << TIE_BITS
            )

        return hash_vectors("vector")

    def _cut_points(self, cell_rows: int) -> np.ndarray:
        """Estimate the cell boundary keys from a small random sample."""
        rows_per_core = (
            self._rows // self._hashed.sparkSession.sparkContext.defaultParallelism
        )
        cell_rows = min(cell_rows, max(rows_per_core, MIN_CELL_ROWS))
        num_cells = min(MAX_CELLS, math.ceil(self._rows * self._trees / cell_rows))
        stride = max(
            1, self._rows * self._trees // max(1, num_cells * _SAMPLES_PER_CELL)
        )
        sample = self._hashed.selectExpr("explode(low) AS low").filter(
            hash_bucket(stride, "low") == 0
        )
        keys = np.sort(
            sample.limit(4 * num_cells * _SAMPLES_PER_CELL).toArrow()["low"].to_numpy()
        )
        tree_starts = np.arange(1, self._trees) << (STRING_BITS + TIE_BITS)
        return np.union1d(keys[_SAMPLES_PER_CELL::_SAMPLES_PER_CELL], tree_starts)

    def _cells_of(self, keys_sql: str) -> Column:
        boundaries = self._cuts

        @F.arrow_udf("array<long>")
        def assign_cells(key_lists: pa.Array) -> pa.Array:
            values, offsets = ragged.from_arrow(key_lists)
            return ragged.to_arrow(
                np.searchsorted(boundaries.value, values, side="right"), offsets
            )

        return assign_cells(F.expr(keys_sql))


@leaves_only_result
def nearest_neighbours(
    queries: DataFrame,
    corpus: DataFrame,
    *,
    k: int,
    recall: float = 0.95,
    trees: int = 8,
    cell_rows: int = 32_768,
    seed: int = 0,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> DataFrame:
    """Return each query's top ``k`` neighbours by inner product: ``query_id, rank, vec_id, score``.

    Each true neighbour is found with probability at least ``recall``; 1 makes the search exact.
    Scores are exact, in double precision. Ranks start at 1, and ties go to the smaller id. Increasing
    ``trees`` creates more copies of the corpus but reduces the number of rows scored.

    A query never matches a row with the same id or a different vector dimension. Rows are dropped
    if the id is null or the vector is null, all zeros, or contains a null or non-finite value. Rows
    with the same id are deduplicated, keeping the best score. The result is empty if either input
    is empty. Other columns are ignored.
    """
    if k < 1 or not 0 < recall <= 1:
        raise ValueError("k must be at least 1, and recall above 0 and at most 1")
    queries, corpus = (
        _select_valid_vectors(df, id_column, vector_column) for df in (queries, corpus)
    )
    # Ties go to the smaller id, so duplicates of a vector past the first k + 1 are never in the top k.
    duplicate_rank = F.row_number().over(
        Window.partitionBy(F.xxhash64("vector"), "vector").orderBy("id")
    )
    corpus = (
        corpus.distinct()
        .withColumn("copy", duplicate_rank)
        .filter(F.col("copy") <= k + 1)
        .drop("copy")
    )
    forest = PrefixForest(materialize(corpus), trees, cell_rows, seed)
    return (
        forest.search(queries.distinct(), k, recall)
        .groupBy("id")
        .agg(F.expr(f"{_top_k_distinct_sql('flatten(collect_list(best))', k)} AS best"))
        .select("id", F.posexplode("best"))
        .selectExpr(
            "id AS query_id", "pos + 1 AS rank", "col.vec_id", "0 - col.loss AS score"
        )
    )


def compute_recall(retrieved: DataFrame, ground_truth: DataFrame) -> float:
    """Return the fraction of ``ground_truth`` neighbours in ``retrieved``, or 1 if there are none to find."""
    flagged = retrieved.select("query_id", "vec_id", F.lit(1).alias("hit"))
    hits = ground_truth.join(flagged, ["query_id", "vec_id"], "left")
    return hits.agg(F.expr("coalesce(avg(coalesce(hit, 0)), 1)")).first()[0]


def _select_valid_vectors(
    df: DataFrame, id_column: str, vector_column: str
) -> DataFrame:
    """Select rows with a non-null id and a finite, non-zero vector.

    Single-precision vectors are not upcast until scoring, which halves the shuffle size.
    """
    vectors = df.select(column(id_column).cast("long"), column(vector_column)).toDF(
        "id", "vector"
    )
    if vectors.dtypes[1][1] != "array<float>":
        vectors = vectors.withColumn("vector", F.col("vector").cast("array<double>"))
    is_finite = F.forall("vector", lambda value: F.abs(value) < math.inf)
    return vectors.filter(
        F.isnotnull("id") & is_finite & F.exists("vector", lambda value: value != 0)
    )


def _norm() -> Column:
    return F.expr(
        "sqrt(aggregate(vector, 0D, (total, value) -> total + double(value) * value))"
    )


def _top_k_distinct_sql(hits_sql: str, k: int) -> str:
    """Build SQL for the top ``k`` of an array of ``(loss, vec_id)``, deduplicated by id."""
    should_append = f"size(kept) < {k} AND NOT array_contains(kept.vec_id, hit.vec_id)"
    return f"""aggregate(sort_array({hits_sql}), CAST(array() AS {HIT_LIST_TYPE}),
        (kept, hit) -> IF({should_append}, array_append(kept, hit), kept))"""

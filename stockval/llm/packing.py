"""Pack tokenized documents into training sequences with bulk-synchronous best-fit bin packing.

Only documents longer than a sequence are split (Ding et al., 2024). The pieces are then assigned
in rounds. Each round

1. opens new sequences, using a lower bound on the number required;
2. range-sorts the pending pieces together with the sequences' gaps (remaining capacity), largest
   first;
3. scans that order to match each piece to the smallest gap that fits it. When pieces compete for
   a gap, the first by rank gets it and the next falls back to the next larger gap;
4. subtracts the assigned pieces from their gaps.

A gap has one *slot* for each time the longest pending piece fits into it, so many short pieces are
assigned at once and a few rounds are enough for a corpus of any size.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stockval.llm import ragged
from stockval.llm.frames import (
    pack_columns,
    iter_block_slices,
    column,
    select_documents,
    unpack_columns,
)
from stockval.llm.tokens import Vocabulary
from stockval.operators.rows import union_all
from stockval.sources.scratch import leaves_only_result, materialize

ID_BYTES = 4
# Encoding to token ids takes about twenty times the size of the texts in memory.
TEXT_BLOCK_BYTES = 2 * 2**20

# An entry's ``step``: its contribution to the running count of free slots.
_GAP, _PIECE = 1, -1


def split_into_pieces(
    documents: DataFrame,
    vocabulary: Vocabulary,
    *,
    max_tokens: int,
    end_id: int,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Tokenize each text, append ``end_id`` and split the result into pieces of ``max_tokens``.

    Returns ``doc_id``, ``piece`` (zero-based), ``start`` (token offset in the document), ``length``
    and ``ids`` (little-endian uint32). The last piece may be shorter, and a null or empty text
    yields only ``end_id``. Rows with a null id are dropped, and duplicate rows yield duplicate
    pieces. Even a very long text is fully encoded before it is split. Empty input yields no pieces.
    Other columns are ignored.
    """

    def split_block(doc_ids: pa.Array, texts: pa.Array) -> pa.RecordBatch:
        ids, offsets = vocabulary.encode(texts).ids()
        ids = np.insert(ids.astype("<u4"), offsets[1:], end_id)
        lengths = np.diff(offsets) + 1
        counts = -(-lengths // max_tokens)
        row = np.repeat(np.arange(len(counts)), counts)
        piece = ragged.concat_ranges(0, counts)
        length = np.minimum(lengths[row] - piece * max_tokens, max_tokens)
        buffers = [
            None,
            pa.py_buffer(ragged.lengths_to_offsets(length * ID_BYTES)),
            pa.py_buffer(ids),
        ]
        encoded = pa.Array.from_buffers(pa.large_binary(), len(row), buffers)
        return pa.record_batch(
            {
                "doc_id": doc_ids.take(row),
                "piece": piece.astype(np.int32),
                "start": piece * max_tokens,
                "length": length,
                "ids": encoded.cast(pa.binary()),
            }
        )

    def split_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in iter_block_slices(batch["text"], TEXT_BLOCK_BYTES):
                # Arrow would otherwise retain memory freed by this worker's earlier blocks and tasks.
                pa.default_memory_pool().release_unused()
                yield split_block(batch["doc_id"][block], batch["text"][block])

    schema = "doc_id long, piece int, start long, length long, ids binary"
    return select_documents(documents, id_column, text_column).mapInArrow(
        split_batches, schema
    )


def pack(
    pieces: DataFrame, capacity: int, *, length_column: str = "length"
) -> DataFrame:
    """Bin-pack pieces into sequences of ``capacity``, adding ``sequence_id`` and ``offset``.

    Offsets within a sequence are contiguous from 0. Every row is assigned separately, including
    duplicates, and ties in length are broken by input order. Both columns are null where the
    length is null, below 1 or above ``capacity``. Existing columns with these names are replaced.
    """
    size = column(length_column).cast("long")
    indexed = materialize(
        pack_columns(pieces, id=F.monotonically_increasing_id(), size=size)
    )
    assigned = _assign_sequences(
        indexed.filter(F.col("size").between(1, capacity)), capacity
    )
    sequence_window = Window.partitionBy("sequence_id").orderBy(F.desc("size"), "id")
    placements = assigned.select(
        "id",
        "sequence_id",
        (F.sum("size").over(sequence_window) - F.col("size")).alias("offset"),
    )
    # Placements grow with the corpus, so they are never broadcast. A shuffle hash join avoids
    # sorting the much wider piece rows.
    packed = indexed.join(placements.hint("shuffle_hash"), "id", "left")
    return unpack_columns(packed, pieces, "sequence_id", "offset")


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence with its ``ids`` and its pieces' ``doc_ids`` and ``lengths``."""
    sorted_pieces = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "length", "ids"))
    )
    concatenated_ids = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    return (
        packed.groupBy("sequence_id")
        .agg(sorted_pieces.alias("pieces"))
        .select(
            "sequence_id",
            F.col("pieces.doc_id").alias("doc_ids"),
            F.col("pieces.length").alias("lengths"),
            concatenated_ids.alias("ids"),
        )
    )


@leaves_only_result
def _assign_sequences(pieces: DataFrame, capacity: int) -> DataFrame:
    """Assign a ``sequence_id`` to every piece ``(id, size)``."""
    is_piece = F.col("step") == _PIECE
    is_assigned = F.col("sequence_id").isNotNull()
    entries = pieces.select("id", "size", F.lit(_PIECE).alias("step"))
    assignments = [pieces.selectExpr("id", "size", "id AS sequence_id").limit(0)]
    num_sequences = 0
    while True:
        piece_counts, gap_counts = _counts_by_size(entries, capacity)
        if not piece_counts.any():
            return union_all(assignments)
        min_size, max_size = np.flatnonzero(piece_counts)[[0, -1]].tolist()

        num_new = _min_new_sequences(piece_counts, gap_counts)
        new_sequences = pieces.sparkSession.range(
            num_sequences, num_sequences + num_new
        )
        entries = entries.union(
            new_sequences.select("id", F.lit(capacity), F.lit(_GAP))
        )
        num_sequences += num_new
        gap_counts[capacity] += num_new

        # Cap the slots per gap at the number needed to give every pending piece a slot.
        max_slots = 1 + np.searchsorted(
            np.cumsum(_reverse_cumsum(gap_counts)[max_size::max_size]),
            piece_counts.sum(),
        )
        slots = F.expr(
            f"sequence(1, greatest(1, least(size div {max_size}, {max_slots})))"
        )
        candidates = entries.filter(F.col("size") >= min_size).withColumn(
            "slot", F.explode(slots)
        )
        matched = materialize(_match_pieces_to_gaps(candidates).filter("slot = 1"))

        assignments.append(
            matched.filter(is_piece & is_assigned).select("id", "size", "sequence_id")
        )
        remaining_gaps = (
            matched.filter(is_assigned)
            .groupBy("sequence_id")
            .agg(F.expr("sum(size * step)"))
        )
        entries = matched.filter(~is_assigned).select("id", "size", "step")
        entries = entries.union(remaining_gaps.withColumn("step", F.lit(_GAP)))


def _match_pieces_to_gaps(entries: DataFrame) -> DataFrame:
    """Add ``sequence_id``: a gap's own id, or the id of the gap a piece is matched to, if any.

    In descending size order, each free slot is pushed onto a stack and each piece pops one. The
    stack depth is a running sum, which needs only one total per run of equal entries in a range
    partition. A piece then gets the slot most recently pushed at its depth.
    """
    sort_keys = (F.desc("size"), F.desc("step"), "id", "slot")
    ranked = materialize(
        entries.repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .withColumns(
            {"range": F.spark_partition_id(), "rank": F.monotonically_increasing_id()}
        )
    )
    # At most two runs per size, plus one per range partition.
    run_keys = ["range", "size", "step"]
    runs = (
        ranked.groupBy(run_keys)
        .agg(F.min("rank").alias("first"), F.sum("step").alias("change"))
        .withColumn(
            "before", F.sum("change").over(Window.orderBy("first")) - F.col("change")
        )
    )
    stack_depth = F.expr("before + step * (rank - first) + greatest(step, 0)")
    # A run visits each depth at most once, so no window partition is larger than the runs table.
    last_slot = F.lag("id").over(Window.partitionBy(stack_depth).orderBy("rank"))
    sequence_id = F.when(F.col("step") == _GAP, F.col("id")).otherwise(last_slot)
    return ranked.join(F.broadcast(runs), run_keys).select(
        *entries.columns, sequence_id.alias("sequence_id")
    )


def _counts_by_size(entries: DataFrame, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Count the pieces and the gaps of each size from 0 to ``capacity``."""
    counts = {step: np.zeros(capacity + 1, np.int64) for step in (_PIECE, _GAP)}
    for step, size, count in entries.groupBy("step", "size").count().collect():
        counts[step][size] = count
    return counts[_PIECE], counts[_GAP]


def _reverse_cumsum(values: np.ndarray) -> np.ndarray:
    return np.cumsum(values[::-1])[::-1]


def _min_new_sequences(piece_counts: np.ndarray, gap_counts: np.ndarray) -> int:
    """Return a lower bound on new sequences, given that a piece needs a gap at least its size."""
    capacity = len(piece_counts) - 1
    token_bound = (
        _reverse_cumsum((piece_counts - gap_counts) * np.arange(capacity + 1)).max()
        / capacity
    )
    pieces_at_least = _reverse_cumsum(piece_counts)
    gaps_at_least = _reverse_cumsum(gap_counts)
    count_bounds = (
        (pieces_at_least[size] - gaps_at_least[size::size].sum()) / (capacity // size)
        for size in np.flatnonzero(piece_counts)
    )
    return math.ceil(max(0, token_bound, *count_bounds))

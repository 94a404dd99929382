"""Substring deduplication: remove passages that already occur in an earlier document.

A *window* is a fixed number of consecutive words. Most windows are unique, and a count-min sketch
filters them out at a cost of four bytes each, so only the rest need an exact comparison:

1. Documents are hash-partitioned into *blocks* of bounded size. Each block builds a sparse sketch:
   the 32-bit fingerprints of its distinct windows, each mapping to one counter per sketch row.
2. The sketch is partitioned into *shards* by window hash, so it scales with the corpus and is never
   collected in one place. Each shard merges the blocks' sketches and returns to each block the
   windows with an estimated count above 1. The sketch never underestimates, so no duplicate is lost.
3. Blocks send the full 128-bit keys of these candidate windows. Shards group them by key and return
   the ones that occur in an earlier document of another block.
4. Blocks remove these windows, and those duplicated within the block, from their texts.

A block emits each distinct window once, so even a passage in a third of all documents creates no
hot key. Texts are shuffled once; the three passes over the blocks reuse the same shuffle files. If
an (id, text) pair has enough duplicate rows to overflow a block, only one of them is processed.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from stockval.llm import frames, ragged
from stockval.llm.frames import column, choose_group_count, clean_text
from stockval.llm.words import Words, combine_hashes, mix64, window_hashes
from stockval.operators.rows import broadcast_if_small, hash_bucket
from stockval.sources.scratch import materialize

# A sketch with these dimensions overestimates about 1% of unique windows.
SKETCH_ROWS = 3
COUNTERS_PER_WINDOW = 4

# Added to each row's text size, so that empty texts also count toward the block size.
ROW_OVERHEAD_BYTES = 32

_ROW_KEY = ["doc_id", "text_hash"]
_SKETCH_SCHEMA = "shard int, block int, first int, marks array<int>"
_CANDIDATE_SCHEMA = (
    "shard int, block int, numbers array<int>,"
    " high array<long>, low array<long>, owners array<long>"
)
_REPLY_SCHEMA = "block int, numbers array<int>"
_RESULT_SCHEMA = "n_words long, n_removed long, removed array<struct<start: int, length: int>>, kept_text string"


def remove_repeated_passages(
    documents: DataFrame,
    *,
    window_words: int = 50,
    id_column: str = "doc_id",
    text_column: str = "text",
    block_bytes: int = 8 * 2**20,
) -> DataFrame:
    """Remove the words of every window that also occurs in a document with a smaller id.

    Words are split on ASCII whitespace and compared without normalization. Adds ``n_words``,
    ``n_removed``, ``removed`` (the removed word spans, zero-indexed) and ``kept_text``, which
    preserves the spacing of the remaining words. Input columns with these names are replaced. A
    task needs about ten times ``block_bytes`` of memory. ``documents`` must be deterministic,
    although its row order may vary.

    Null texts are treated as empty. Texts shorter than a window are kept, as are repeats within one
    document. Rows with the same id are all returned and are not deduplicated against each other.
    Null ids sort last. A text larger than a block is still loaded in full and needs proportionally
    more memory. Empty input produces empty output.
    """
    other_columns = [name for name in documents.columns if name != text_column]
    doc_id = F.coalesce(column(id_column).cast("long"), F.lit(np.iinfo(np.int64).max))
    keyed_df = documents.select(
        doc_id.alias("doc_id"),
        F.when(column(text_column).isNotNull(), clean_text(text_column)).alias("text"),
        F.struct(
            *(column(name).alias(f"c{i}") for i, name in enumerate(other_columns))
        ).alias("others"),
    ).withColumn("text_hash", F.xxhash64("text"))
    row_bytes = (
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + ROW_OVERHEAD_BYTES
    )
    sizes_df = keyed_df.groupBy(*_ROW_KEY, row_bytes.alias("size")).count()
    is_hot_key = (F.col("count") - 1) * F.col("size") > block_bytes
    shuffle_bytes = F.col("size") * F.when(is_hot_key, 1).otherwise(F.col("count"))
    corpus_bytes, has_hot_keys = sizes_df.agg(
        F.sum(shuffle_bytes), F.bool_or(is_hot_key)
    ).first()
    num_groups = choose_group_count(
        documents.sparkSession, corpus_bytes or 0, block_bytes
    )
    if has_hot_keys:
        hot_keys_df = materialize(sizes_df.filter(is_hot_key).select(_ROW_KEY))
        result_df = _remove_passages_with_hot_keys(
            keyed_df, broadcast_if_small(hot_keys_df), window_words, num_groups
        )
    else:
        result_df = _remove_passages_by_block(keyed_df, window_words, num_groups)

    result_columns = StructType.fromDDL(_RESULT_SCHEMA).names
    input_exprs = {name: F.col(f"others.c{i}") for i, name in enumerate(other_columns)}
    input_exprs[text_column] = F.col("text")
    passthrough_columns = (
        name for name in documents.columns if name.lower() not in result_columns
    )
    return result_df.select(
        *(input_exprs[name].alias(name) for name in passthrough_columns),
        *result_columns,
    )


def _remove_passages_by_block(df: DataFrame, width: int, num_groups: int) -> DataFrame:
    """Add the result columns to ``df``, using ``num_groups`` blocks and as many shards."""
    blocks = df.withColumn("block", hash_bucket(num_groups, *_ROW_KEY)).groupBy("block")
    sketch_df = blocks.applyInArrow(
        lambda block: _build_sketch(block, width, num_groups), _SKETCH_SCHEMA
    )
    sketch_hits_df = sketch_df.groupBy("shard").applyInArrow(
        _estimate_repeats, _REPLY_SCHEMA
    )
    candidates_df = blocks.cogroup(sketch_hits_df.groupBy("block")).applyInArrow(
        lambda block, replies: _select_candidate_windows(
            block, replies, width, num_groups
        ),
        _CANDIDATE_SCHEMA,
    )
    duplicates_df = candidates_df.groupBy("shard").applyInArrow(
        _find_duplicate_windows, _REPLY_SCHEMA
    )
    return blocks.cogroup(duplicates_df.groupBy("block")).applyInArrow(
        lambda block, replies: _remove_block_passages(block, replies, width),
        StructType([*df.schema, *StructType.fromDDL(_RESULT_SCHEMA)]),
    )


def _remove_passages_with_hot_keys(
    df: DataFrame, hot_keys_df: DataFrame, width: int, num_groups: int
) -> DataFrame:
    """Remove passages, processing one row per hot key and joining its result back to the rest."""
    hot_df, regular_df = (
        df.join(hot_keys_df, _ROW_KEY, how) for how in ("semi", "anti")
    )
    deduplicated_df = regular_df.unionByName(hot_df.dropDuplicates(_ROW_KEY))
    result_df = materialize(
        _remove_passages_by_block(deduplicated_df, width, num_groups)
    )
    hot_result_df = result_df.join(hot_keys_df, _ROW_KEY, "semi").drop("text", "others")
    return result_df.join(hot_keys_df, _ROW_KEY, "anti").unionByName(
        hot_df.join(hot_result_df, _ROW_KEY)
    )


def _iter_batches(block: pa.Table) -> Iterator[tuple[pa.Table, Words]]:
    """Yield a block's rows and their words in batches, to keep intermediate arrays small."""
    # A reused worker would otherwise retain memory allocated for previous blocks.
    pa.default_memory_pool().release_unused()
    for row_slice in frames.iter_block_slices(block["text"]):
        yield block[row_slice], Words.split(block["text"][row_slice].combine_chunks())


def _window_keys(words: Words, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the high and low halves of every window key, and the window count per text."""
    window_starts, offsets = words.windows(width)
    half_width = (width + 1) // 2
    half_hashes = window_hashes(words.hashes(), half_width)
    low = half_hashes[window_starts]
    return (
        combine_hashes(low, half_hashes[window_starts + (width - half_width)]),
        low,
        np.diff(offsets),
    )


class _BlockWindows:
    """The distinct windows of a block, indexed in key order so indices do not depend on row order.

    ``high`` and ``low`` hold the two halves of each 128-bit key.
    """

    def __init__(self, block: pa.Table, width: int) -> None:
        keys = (_window_keys(words, width) for _, words in _iter_batches(block))
        high, low, counts = map(np.concatenate, zip(*keys))
        self._order = _argsort_keys(high, low).astype(np.min_scalar_type(len(high)))
        # Reorder one array at a time, so that only one extra copy is in memory.
        high = high[self._order]
        low = low[self._order]
        self._runs = ragged.find_run_offsets(high, low)
        self.high = high = high[self._runs[:-1]]
        self.low = low = low[self._runs[:-1]]

        self._ids, ranks = np.unique(block["doc_id"].to_numpy(), return_inverse=True)
        self._ranks = np.repeat(ranks.astype(np.min_scalar_type(len(ranks))), counts)[
            self._order
        ]
        self._earliest = np.minimum.reduceat(self._ranks, self._runs[:-1])

    def owners(self, window_indices: np.ndarray) -> np.ndarray:
        """Return the smallest id of the documents containing each of the given windows."""
        return self._ids[self._earliest[window_indices]]

    def repeats(self, cross_block_indices: np.ndarray) -> np.ndarray:
        """Return a mask, in text order, of occurrences outside their window's earliest document."""
        is_cross_block = np.zeros(len(self._earliest), bool)
        is_cross_block[cross_block_indices] = True
        counts = np.diff(self._runs)
        sorted_mask = np.repeat(is_cross_block, counts) | (
            self._ranks > np.repeat(self._earliest, counts)
        )
        is_duplicate = np.empty_like(sorted_mask)
        is_duplicate[self._order] = sorted_mask
        return is_duplicate


def _build_sketch(block: pa.Table, width: int, num_shards: int) -> pa.Table:
    high = _BlockWindows(block, width).high
    routing_columns, offsets = _partition_by_shard(block, num_shards, high)
    fingerprints = ragged.to_arrow(high.astype(np.uint32).view(np.int32), offsets)
    return pa.table(
        {
            **routing_columns,
            "first": offsets[:-1].astype(np.int32),
            "marks": fingerprints,
        }
    )


def _select_candidate_windows(
    block: pa.Table, sketch_hits: pa.Table, width: int, num_shards: int
) -> pa.Table:
    windows = _BlockWindows(block, width)
    window_indices = np.sort(ragged.from_arrow(sketch_hits["numbers"])[0])
    routing_columns, offsets = _partition_by_shard(
        block, num_shards, windows.high[window_indices]
    )
    list_columns = {
        "numbers": window_indices,
        "high": windows.high[window_indices].view(np.int64),
        "low": windows.low[window_indices].view(np.int64),
        "owners": windows.owners(window_indices),
    }
    return pa.table(
        routing_columns
        | {k: ragged.to_arrow(v, offsets) for k, v in list_columns.items()}
    )


def _remove_block_passages(
    block: pa.Table, duplicates: pa.Table, width: int
) -> pa.Table:
    is_duplicate = _BlockWindows(block, width).repeats(
        ragged.from_arrow(duplicates["numbers"])[0]
    )
    results = []
    for batch, words in _iter_batches(block):
        window_starts, _ = words.windows(width)
        batch_mask, is_duplicate = np.split(is_duplicate, [len(window_starts)])
        results.append(
            _remove_row_passages(batch, words, window_starts[batch_mask], width)
        )
    return pa.concat_tables(results)


def _remove_row_passages(
    block: pa.Table, words: Words, window_starts: np.ndarray, width: int
) -> pa.Table:
    """Build the result rows, given the sorted first-word indices of the windows to remove."""
    row_indices = np.searchsorted(words.offsets, window_starts, side="right") - 1
    passage_offsets = ragged.find_run_offsets(
        row_indices, np.cumsum(np.diff(window_starts, prepend=0) > width)
    )
    row_indices, starts = (
        row_indices[passage_offsets[:-1]],
        window_starts[passage_offsets[:-1]],
    )
    ends = window_starts[passage_offsets[1:] - 1] + width
    row_offsets = np.searchsorted(row_indices, np.arange(block.num_rows + 1))
    spans = [
        pa.array(x, pa.int32())
        for x in (starts - words.offsets[row_indices], ends - starts)
    ]
    kept_texts = [
        _remove_word_spans(words, row_index, starts[first:last], ends[first:last])
        for row_index, (first, last) in enumerate(pairwise(row_offsets))
    ]
    removed_spans = pa.StructArray.from_arrays(spans, ["start", "length"])
    return pa.table(
        {
            **{name: block[name] for name in block.column_names if name != "block"},
            "n_words": words.counts,
            "n_removed": ragged.sums(ends - starts, row_offsets),
            "removed": ragged.to_arrow(removed_spans, row_offsets),
            "kept_text": pa.array(kept_texts, block["text"].type),
        }
    )


def _partition_by_shard(
    block: pa.Table, num_shards: int, high: np.ndarray
) -> tuple[dict, np.ndarray]:
    """Range-partition sorted keys, returning each shard's routing columns and key offsets."""
    shard_ids = (
        (high >> np.uint64(32)) * np.uint64(num_shards) >> np.uint64(32)
    ).astype(np.int32)
    offsets = ragged.find_run_offsets(shard_ids)
    block_ids = np.full(len(offsets) - 1, block["block"][0].as_py(), np.int32)
    return {"shard": shard_ids[offsets[:-1]], "block": block_ids}, offsets


def estimate_counts(fingerprints: np.ndarray) -> np.ndarray:
    """Estimate each fingerprint's count with a count-min sketch, which never underestimates."""
    width = np.uint64(max(1, COUNTERS_PER_WINDOW * len(fingerprints)))
    estimates = np.full(len(fingerprints), len(fingerprints), np.uint32)
    hashes = fingerprints.astype(np.uint64)
    for _ in range(SKETCH_ROWS):
        hashes += np.uint64(1)
        hashes = mix64(hashes)
        buckets = (hashes % width).view(np.int64)
        counters = np.zeros(width, np.uint32)
        np.add.at(counters, buckets, np.uint32(1))
        np.minimum(estimates, counters[buckets], out=estimates)
        del buckets, counters
    return estimates


def _estimate_repeats(shard: pa.Table) -> pa.Table:
    fingerprints, offsets = ragged.from_arrow(shard["marks"])
    window_indices = ragged.concat_ranges(
        shard["first"].to_numpy(), np.diff(offsets)
    ).astype(np.int32)
    return _build_reply(
        shard, window_indices, offsets, estimate_counts(fingerprints) > 1
    )


def _find_duplicate_windows(shard: pa.Table) -> pa.Table:
    window_indices, offsets = ragged.from_arrow(shard["numbers"])
    high, low, doc_ids = (
        ragged.from_arrow(shard[name])[0] for name in ("high", "low", "owners")
    )
    order = _argsort_keys(high, low)
    group_offsets = ragged.find_run_offsets(high[order], low[order])
    min_doc_ids = np.empty_like(doc_ids)
    min_doc_ids[order] = np.repeat(
        ragged.reduce_rows(np.minimum, doc_ids[order], group_offsets),
        np.diff(group_offsets),
    )
    return _build_reply(shard, window_indices, offsets, doc_ids > min_doc_ids)


def _build_reply(
    shard: pa.Table, window_indices: np.ndarray, offsets: np.ndarray, is_hit: np.ndarray
) -> pa.Table:
    """Return the block id and flagged window indices for each shard row with at least one hit."""
    counts = ragged.sums(is_hit, offsets, np.int64)
    hits = ragged.to_arrow(window_indices[is_hit], ragged.lengths_to_offsets(counts))
    return pa.table({"block": shard["block"], "numbers": hits}).filter(counts > 0)


def _argsort_keys(high: np.ndarray, low: np.ndarray) -> np.ndarray:
    """Argsort 128-bit keys. Sorting on the high half alone is faster and nearly always enough."""
    order = np.argsort(high)
    ties = np.flatnonzero(np.diff(high[order]) == 0)
    return (
        order
        if (low[order[ties]] == low[order[ties + 1]]).all()
        else np.lexsort((low, high))
    )


def _remove_word_spans(
    words: Words, row_index: int, starts: np.ndarray, ends: np.ndarray
) -> bytes:
    """Return a row's text without the given word spans and their trailing whitespace."""
    position = words.text_starts[row_index]
    text_end = words.text_starts[row_index + 1] - 1
    parts = []
    for start, end in zip(starts, ends):
        parts.append(words.data[position : words.starts[start]])
        if end == words.offsets[row_index + 1]:
            return b"".join(parts).rstrip()
        position = words.starts[end]
    return b"".join([*parts, words.data[position:text_end]])

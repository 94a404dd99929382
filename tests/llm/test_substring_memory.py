"""Passage removal uses little memory beyond a block's window keys."""

from __future__ import annotations

import tracemalloc

import pyarrow as pa

from stockval.llm import substrings


def test_peak_memory_is_under_eight_times_block_size():
    texts = [
        " ".join(f"{row % 1500 * 500 + n:06d}" for n in range(500))
        for row in range(2400)
    ]
    block = pa.table({"doc_id": range(len(texts)), "text": texts})
    empty_matches = pa.table({"numbers": pa.array([], pa.list_(pa.int32()))})
    tracemalloc.start()
    try:
        deduplicated = substrings._remove_block_passages(block, empty_matches, 50)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert deduplicated["kept_text"].to_pylist() == texts[:1500] + [""] * 900
    assert peak_bytes < 8 * block["text"].nbytes

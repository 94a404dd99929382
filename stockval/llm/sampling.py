"""Bounded training samples for the classifiers, which are fitted in a single process."""

from __future__ import annotations

import pickle
from collections import defaultdict
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockval.operators.rows import hash_bucket
from stockval.sources.scratch import materialize

MIN_ROWS_PER_LABEL = 20

_HASH_RANGE = 2**31 - 1


def sample_balanced(
    df: DataFrame,
    hash_column: str,
    max_rows: int,
    min_rows_per_label: int = MIN_ROWS_PER_LABEL,
) -> DataFrame:
    """Sample about ``max_rows`` distinct rows, balanced by ``label``, by hashing ``hash_column``.

    Each label gets a quota of at least ``min_rows_per_label``. If the budget cannot cover all
    labels, only the most frequent are sampled, so rare labels cannot displace them. The added
    ``weight`` is the inverse sampling rate. The sample is independent of order and partitioning.
    """
    label_counts = df.groupBy("label").count().orderBy(F.desc("count"), "label")
    classes = (
        label_counts.limit(max(1, max_rows // min_rows_per_label))
        .toArrow()
        .sort_by("count")
    )

    # Allocate to small classes first so their unused quota goes to the larger ones.
    weights, remaining_rows = [], max_rows
    for i, size in enumerate(classes["count"].to_pylist()):
        quota = min(size, remaining_rows / (classes.num_rows - i))
        weights.append(size / quota)
        remaining_rows -= quota
    label_weights = classes.select(["label"]).append_column(
        "weight", pa.array(weights, pa.float64())
    )
    weighted = df.join(
        F.broadcast(df.sparkSession.createDataFrame(label_weights)), "label"
    )
    return weighted.filter(
        hash_bucket(_HASH_RANGE, hash_column) * F.col("weight") < _HASH_RANGE
    ).distinct()


def limit_deterministically(df: DataFrame, max_rows: int) -> DataFrame:
    """Enforce a hard, reproducible limit of ``max_rows``. Intended for narrow rows."""
    return df.orderBy(F.hash(*df.columns), *df.columns).limit(max_rows)


def bounded_sample(sample: DataFrame, max_rows: int, max_bytes: int) -> DataFrame:
    """Return distinct ``(text, label, weight)`` rows within both limits, each with a hash ``key``.

    Each label has its own byte quota, and a text that exceeds the remaining quota is skipped. Rows
    are selected by size alone, before any text is collected.
    """
    rows = sample.select("text", "label", "weight").distinct()
    rows = materialize(rows.withColumn("key", F.xxhash64("label", "text")))
    sizes = rows.selectExpr(
        "xxhash64(label) AS label", "key", "octet_length(text) AS size"
    )
    sizes_by_label: dict[int, dict[int, int]] = defaultdict(dict)
    for label, key, size in limit_deterministically(sizes, max_rows).collect():
        sizes_by_label[label][key] = size

    selected_keys, remaining_bytes = [], max_bytes
    for i, text_sizes in enumerate(
        sorted(sizes_by_label.values(), key=lambda group: sum(group.values()))
    ):
        quota = remaining_bytes // (len(sizes_by_label) - i)
        for key, size in text_sizes.items():
            if size <= quota:
                selected_keys.append(key)
                quota = quota - size
                remaining_bytes = remaining_bytes - size
    keys = rows.sparkSession.createDataFrame(
        pa.table({"key": pa.array(selected_keys, pa.int64())})
    )
    return rows.join(F.broadcast(keys), "key", "left_semi")


def fit_on_executor(sample: DataFrame, fit: Callable[[pa.Table], dict]) -> dict:
    """Run ``fit`` on an executor over a hash-ordered ``bounded_sample`` and return its parameters."""

    def fit_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if all_batches := list(batches):
            params = fit(pa.Table.from_batches(all_batches).sort_by("key"))
            yield pa.record_batch({"values": [pickle.dumps(params)]})

    fitted = sample.coalesce(1).mapInArrow(fit_partition, "values binary").collect()
    return pickle.loads(fitted[0][0]) if fitted else fit(sample.limit(0).toArrow())

"""Detect benchmark passages in training documents by winnowing, using only Spark SQL functions.

Winnowing selects the k-gram with the smallest hash from every ``span`` consecutive words
(Schleimer, Wilkerson and Aiken, 2003). Two texts that share such a span select the same k-gram, so
joining on the selected fingerprints finds every shared window using a fraction of the k-grams. Each
hit is then expanded to the surrounding windows, which are verified word for word.

Many items may share a window, such as an instruction. Each window therefore carries only a hash of
its item set, and each combination of sets is resolved to item ids once rather than per document.
"""

from __future__ import annotations

import string
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockval.llm.frames import column, clean_text
from stockval.operators.rows import prepare_skewed_lookup, broadcast_if_small
from stockval.sources.scratch import leaves_only_result, materialize

# Matches digits, lowercase letters and all non-ASCII characters. The equivalent negated character
# class makes tokenization several times slower.
WORD_PATTERN = r"[0-9a-z\x80-\x{10FFFF}]+"

# Longer k-grams produce fewer false positives, but more of them are selected.
MAX_GRAM_WORDS = 5

_POSITION_MASK = 2**31 - 1


@leaves_only_result
def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    *,
    window_words: int = 13,
    min_percent: int = 5,
    id_column: str = "doc_id",
    text_column: str = "text",
    item_id_column: str = "item_id",
    item_text_column: str = "text",
) -> DataFrame:
    """Find the words in each document that are covered by a matching benchmark window.

    A window is ``window_words`` consecutive words of an item, or the entire item if it is shorter.
    ASCII case and punctuation are ignored. Returns ``doc_id``, ``n_words``, ``n_hit``, ``matches``
    (the occurrences, with zero-based word offsets), ``item_ids`` (sorted strings) and
    ``contaminated``, which is true if at least one word and at least ``min_percent`` percent of the
    words are covered. Other columns of both inputs are ignored.

    Every row is evaluated on its own text and returned, even with a null or duplicate id. Null texts
    have no words, and items without words match nothing. Items with the same id count as one; an
    item with a null id still matches but is not listed. Even a very long text is held as a single
    array of words. Empty ``documents`` produce no rows, and an empty ``benchmark`` produces no hits.
    """
    text = clean_text(text_column)
    key = F.struct(
        column(id_column).alias("doc_id"), F.xxhash64(text).alias("text_hash")
    )
    texts = documents.select(key.alias("key"), text.alias("text"))
    windows = materialize(
        _build_benchmark_windows(
            benchmark, item_id_column, item_text_column, window_words
        )
    )
    spans = sorted(windows.agg(F.collect_set("span")).first()[0]) or [window_words]

    hits = materialize(
        _match_fingerprints(texts, _build_fingerprint_index(windows, spans), spans)
    )
    window_items = materialize(_map_windows_to_items(windows))
    doc_matches = materialize(
        _aggregate_matches(
            _verify_matches(texts, hits.filter("starts IS NOT NULL"), window_items)
        )
    )
    doc_matches = doc_matches.join(
        prepare_skewed_lookup(_resolve_item_ids(doc_matches, window_items)), "item_sets"
    )
    doc_rows = hits.filter("stands_for_row")
    n_hit = F.coalesce("n_hit", F.lit(0))
    return doc_rows.join(doc_matches, "key", "left").select(
        "key.doc_id",
        "n_words",
        n_hit.alias("n_hit"),
        F.coalesce("matches", F.array()).alias("matches"),
        F.coalesce("item_ids", F.array()).alias("item_ids"),
        ((n_hit > 0) & (100 * n_hit >= min_percent * F.col("n_words"))).alias(
            "contaminated"
        ),
    )


def _tokenize(text: Column) -> Column:
    lowercased = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return F.regexp_extract_all(lowercased, F.lit(WORD_PATTERN), 0)


def _positions(count: Column) -> Column:
    """Return the sequence from 1 to ``count``, or an empty array if ``count`` is not positive."""
    return F.when(count > 0, F.sequence(F.lit(1), count)).otherwise(F.array())


def _build_benchmark_windows(
    benchmark: DataFrame, id_column: str, text_column: str, width: int
) -> DataFrame:
    """Return each window's ``words`` and ``span``, the number of leading words used for winnowing.

    Spans of short items are rounded down to powers of two to limit the number of fingerprint types.
    """
    items = benchmark.select(
        column(id_column).cast("string").alias("item_id"),
        _tokenize(clean_text(text_column)).alias("all"),
    )
    starts = _positions(
        F.greatest(F.size("all") - (width - 1), F.least(F.size("all"), F.lit(1)))
    )
    length = F.size("words")
    powers_of_two = [2**power for power in range(width.bit_length())]
    span = F.array_max(
        F.filter(F.lit([*powers_of_two, width]), lambda span: span <= length)
    )
    return (
        items.withColumn("start", F.explode_outer(starts))
        .filter("start IS NOT NULL")
        .select("item_id", F.slice("all", F.col("start"), width).alias("words"))
        .withColumn("span", span)
    )


def _merge_sliding_hashes(
    df: DataFrame, width: int, merge: Callable[..., Column]
) -> DataFrame:
    """Merge ``hashes`` over a sliding window of size ``width``, doubling the coverage each step."""
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        count = F.greatest(F.size("hashes") - step, F.lit(0))
        left, right = (F.slice("hashes", start, count) for start in (1, 1 + step))
        df = df.withColumn("hashes", F.zip_with(left, right, lambda a, b: merge(a, b)))
        covered += step
    return df


def _with_selected_kgrams(df: DataFrame, span: int) -> DataFrame:
    """Append to ``picks`` the minimum-hash k-gram of every ``span`` consecutive ``words``."""
    kgram_size = min(MAX_GRAM_WORDS, span // 2 + 1)

    # Store the position in the low bits so that the minimum retains it and the leftmost wins ties.
    def encode_position(hash_value: Column, index: Column) -> Column:
        return hash_value.bitwiseAND(~_POSITION_MASK).bitwiseOR(index + 1)

    def to_kgram_struct(encoded_hash: Column) -> Column:
        position = encoded_hash.bitwiseAND(_POSITION_MASK).cast("int").alias("position")
        return F.struct(
            F.lit(span).alias("span"), F.lit(kgram_size).alias("gram"), position
        )

    df = df.withColumn("hashes", F.transform("words", lambda word: F.xxhash64(word)))
    df = _merge_sliding_hashes(df, kgram_size, F.xxhash64).withColumn(
        "hashes", F.transform("hashes", encode_position)
    )
    selected_kgrams = F.concat(
        "picks", F.transform(F.array_distinct("hashes"), to_kgram_struct)
    )
    return (
        _merge_sliding_hashes(df, span - kgram_size + 1, F.least)
        .withColumn("picks", selected_kgrams)
        .drop("hashes")
    )


def _winnow(df: DataFrame, spans: Sequence[int]) -> DataFrame:
    """Return one row per selected k-gram (``pick``), with its ``number`` and ``fingerprint``.

    If no k-gram is selected from ``words``, the row is kept with a null ``pick`` and ``number``.
    """
    df = df.withColumn("picks", F.array())
    for span in spans:
        df = _with_selected_kgrams(df, span)
    kgram = F.slice("words", F.col("pick.position"), F.col("pick.gram"))
    # An inner explode would let the optimizer duplicate the whole computation in a non-empty filter.
    exploded = df.select("*", F.posexplode_outer("picks").alias("number", "pick"))
    return exploded.withColumn("fingerprint", F.xxhash64("pick.span", kgram))


def _build_fingerprint_index(windows: DataFrame, spans: Sequence[int]) -> DataFrame:
    """Map each fingerprint to its ``uses``: its minimum and maximum word offset per window length."""
    prefixes = windows.select(
        "span",
        F.size("words").alias("length"),
        F.slice("words", 1, F.col("span")).alias("words"),
    )
    offset = F.col("pick.position") - 1
    return materialize(
        _winnow(prefixes, spans)
        .filter("pick.span = span")
        .groupBy("fingerprint", "length")
        .agg(F.min(offset).alias("least_lead"), F.max(offset).alias("most_lead"))
        .groupBy("fingerprint")
        .agg(
            F.collect_list(F.struct("length", "least_lead", "most_lead")).alias("uses")
        )
    )


def _match_fingerprints(
    texts: DataFrame, fingerprints: DataFrame, spans: Sequence[int]
) -> DataFrame:
    """Return one row per fingerprint hit, with ranges of candidate window positions in ``starts``.

    The first row of each text is always kept to represent it, and is flagged ``stands_for_row``.
    """

    def to_start_range(index_entry: Column) -> Column:
        first, last = (
            F.col("pick.position") - index_entry[field]
            for field in ("most_lead", "least_lead")
        )
        return F.struct(
            first.alias("first"),
            last.alias("last"),
            index_entry["length"].alias("length"),
        )

    is_representative = (F.coalesce("number", F.lit(0)) == 0).alias("stands_for_row")
    return (
        _winnow(texts.select("key", _tokenize(F.col("text")).alias("words")), spans)
        .selectExpr(
            "key", "bigint(size(words)) AS n_words", "number", "pick", "fingerprint"
        )
        .join(broadcast_if_small(fingerprints), "fingerprint", "left")
        .select("key", "n_words", is_representative, "pick", "uses")
        .filter("stands_for_row OR uses IS NOT NULL")
        .select(
            "key",
            "n_words",
            "stands_for_row",
            F.transform("uses", to_start_range).alias("starts"),
        )
    )


def _map_windows_to_items(windows: DataFrame) -> DataFrame:
    """Return distinct window-item pairs with ``item_set``, a hash of all the window's item ids."""
    window_key = ["window", "length"]
    window_items = windows.select(
        "item_id",
        F.size("words").alias("length"),
        F.array_join("words", " ").alias("window"),
    ).distinct()
    item_set_hashes = window_items.groupBy(window_key).agg(
        F.bit_xor(F.xxhash64("item_id")).alias("item_set")
    )
    return window_items.join(prepare_skewed_lookup(item_set_hashes), window_key)


def _verify_matches(
    texts: DataFrame, hits: DataFrame, window_items: DataFrame
) -> DataFrame:
    """Verify the candidates around each hit, returning one row per id, text and window occurrence."""
    # Pack start and length into one bigint so that they can be deduplicated in linear time.
    candidates_expr = """flatten(transform(hits, hit -> transform(
        sequence(hit.first, hit.last), start -> shiftleft(bigint(start), 32) + hit.length)))"""
    hits = hits.groupBy("key").agg(F.flatten(F.collect_set("starts")).alias("hits"))
    candidates = (
        texts.join(broadcast_if_small(hits.select("key")), "key", "left_semi")
        .dropDuplicates(["key"])
        .join(hits, "key")
        .select("key", "hits", _tokenize(F.col("text")).alias("words"))
        .selectExpr(
            "key", "words", f"explode(array_distinct({candidates_expr})) AS place"
        )
        .filter(f"place >= {2**32}")
        .selectExpr(
            "*", f"int(place div {2**32}) AS start", f"int(place % {2**32}) AS length"
        )
        .select(
            "key",
            (F.col("start") - 1).alias("start"),
            "length",
            F.array_join(F.slice("words", F.col("start"), F.col("length")), " ").alias(
                "window"
            ),
        )
    )
    return candidates.join(
        prepare_skewed_lookup(window_items.drop("item_id").distinct()),
        ["window", "length"],
    )


def _aggregate_matches(occurrences: DataFrame) -> DataFrame:
    return (
        occurrences.groupBy("key")
        .agg(
            F.sort_array(F.collect_list(F.struct("start", "length"))).alias("matches"),
            F.sort_array(F.collect_set("item_set")).alias("item_sets"),
        )
        .withColumn("n_hit", _count_covered_words(F.col("matches")))
    )


def _resolve_item_ids(doc_matches: DataFrame, window_items: DataFrame) -> DataFrame:
    """Resolve each distinct ``item_sets`` combination in ``doc_matches`` to its ``item_ids``."""
    return (
        doc_matches.select("item_sets")
        .distinct()
        .withColumn("item_set", F.explode("item_sets"))
        .join(
            prepare_skewed_lookup(
                window_items.select("item_set", "item_id").distinct()
            ),
            "item_set",
        )
        .groupBy("item_sets")
        .agg(F.sort_array(F.collect_set("item_id")).alias("item_ids"))
    )


def _count_covered_words(matches: Column) -> Column:
    """Count the words in the union of sorted, possibly overlapping matches."""

    def merge_match(acc: Column, match: Column) -> Column:
        end = F.greatest(acc["end"], match["start"] + match["length"])
        newly_covered = end - F.greatest(acc["end"], match["start"])
        return F.struct((acc["words"] + newly_covered).alias("words"), end.alias("end"))

    initial_value = F.struct(
        F.lit(0).cast("long").alias("words"), F.lit(0).alias("end")
    )
    return F.aggregate(matches, initial_value, merge_match)["words"]

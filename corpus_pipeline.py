"""Pipeline that turns raw documents into packed training sequences.

Every stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the input table directory. All
stages except the last return the retained documents with their input columns. Extra columns pass
through regardless of name. Null text is treated as empty, very long text is read in full, and
empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockval.llm import jobs
from stockval.llm.contamination import find_contamination
from stockval.llm.frames import pack_columns, unpack_columns
from stockval.llm.language import identify_language, train_language_model
from stockval.llm.near_duplicates import near_duplicate_groups
from stockval.llm.packing import split_into_pieces, pack
from stockval.llm.substrings import remove_repeated_passages
from stockval.operators.rows import broadcast_if_small, first_per_key
from stockval.sources.scratch import leaves_only_result, materialize


def keep_identified_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents rejected by a language identification model trained on their ``lang`` labels.

    Null texts and texts with no letters are rejected too. If no document is labelled, there is no
    training data and all documents are kept.
    """
    model = train_language_model(docs)
    if not model.languages:
        return docs
    return unpack_columns(
        identify_language(pack_columns(docs, "text"), model).filter("NOT rejected"),
        docs,
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest id in each near-duplicate group, and drop rows with null ids.

    If several rows share that id, ties are broken by text and then by the remaining columns
    serialized as JSON, both descending. Only those rows are shuffled for the comparison.
    """
    id_counts = materialize(
        near_duplicate_groups(docs).groupBy("doc_id", "kept").count()
    )
    packed_docs = pack_columns(docs, "doc_id", "text").filter("doc_id IS NOT NULL")

    def filter_by_ids(condition: str, how: str) -> DataFrame:
        return packed_docs.join(
            broadcast_if_small(id_counts.filter(condition).select("doc_id")),
            "doc_id",
            how,
        )

    unique_id_docs = filter_by_ids("NOT kept OR count > 1", "left_anti")
    duplicate_id_docs = filter_by_ids("kept AND count > 1", "left_semi")
    deduplicated = first_per_key(
        duplicate_id_docs, ["doc_id"], F.desc("text"), F.to_json("others").desc()
    )
    return unpack_columns(unique_id_docs.unionByName(deduplicated), docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages found in an earlier document, and drop documents that lose all their words.

    ``n_chars`` is recomputed for shortened texts. All other documents are unchanged.
    """
    column_updates = {"text": F.expr("IF(n_removed > 0, kept_text, text)")}
    if "n_chars" in docs.columns:
        column_updates["n_chars"] = F.expr(
            "IF(n_removed > 0, length(kept_text), n_chars)"
        )
    deduplicated = remove_repeated_passages(
        pack_columns(docs, "doc_id", *column_updates)
    )
    return unpack_columns(
        deduplicated.filter("n_removed = 0 OR n_removed < n_words").withColumns(
            column_updates
        ),
        docs,
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop all rows of each document that is at least 5% benchmark text."""
    contamination = find_contamination(docs, jobs.read(spark, sf_dir, "benchmark"))
    contaminated_ids = broadcast_if_small(
        materialize(contamination.filter("contaminated").select("doc_id"))
    )
    return docs.join(
        contaminated_ids,
        docs["doc_id"].eqNullSafe(contaminated_ids["doc_id"]),
        "left_anti",
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document piece, with its token ``ids`` and position in a sequence."""
    vocabulary = jobs.load_vocabulary(jobs.PACKING_TOKENIZER)
    pieces = split_into_pieces(
        docs, vocabulary, max_tokens=jobs.SEQUENCE_TOKENS, end_id=jobs.EOS_TOKEN_ID
    )
    packed = pack(pieces.withColumn("ids_crc32", F.crc32("ids")), jobs.SEQUENCE_TOKENS)
    return packed.select(*packed.drop("ids").columns, "ids")


STAGES = [
    ("language_id", keep_identified_languages),
    ("near_dedup", drop_near_duplicates),
    ("substring_dedup", cut_repeated_passages),
    ("decontamination", drop_contaminated),
    ("packing", pack_sequences),
]


@leaves_only_result
def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result as Parquet for the next stage."""
    docs = jobs.read(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = leaves_only_result(stage)(spark, docs, sf_dir)
    return docs

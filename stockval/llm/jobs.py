"""Jobs that run the operators on a directory of tables. Each job takes ``(spark, data_dir)``.

The tables are ``documents`` (doc_id, text, lang), ``benchmark`` (item_id, text), ``labels``
(doc_id, quality, toxic), ``embeddings`` (vec_id, embedding) and ``conversations`` (conv_id, turn,
role, text), each stored as ``NAME.parquet``.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stockval.llm.contamination import find_contamination
from stockval.llm.conversations import repair_conversations
from stockval.llm.jaccard import jaccard_groups
from stockval.llm.language import identify_language, train_language_model
from stockval.llm.licenses import scan_licenses
from stockval.llm.near_duplicates import near_duplicate_groups
from stockval.llm.neighbours import nearest_neighbours
from stockval.llm.packing import split_into_pieces, pack
from stockval.llm.quality import score_quality, train_quality_model, with_statistics
from stockval.llm.substrings import remove_repeated_passages
from stockval.llm.tokens import Vocabulary, count_tokens
from stockval.llm.toxicity import score_toxicity, train_classifier_chain
from stockval.llm.whitening import (
    fit_whitening,
    identity_error,
    is_valid_vector,
    whiten,
)
from stockval.sources.scratch import materialize, temporary_stages

PACKING_TOKENIZER = "word_bpe_49k.json"
SEQUENCE_TOKENS = 4096
EOS_TOKEN_ID = 1


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def load_vocabulary(tokenizer: str) -> Vocabulary:
    """Load a tokenizer file. Relative paths are resolved against ``$TOKENIZER_DIR``, if set."""
    return Vocabulary(os.path.join(os.environ.get("TOKENIZER_DIR", ""), tokenizer))


def held_out() -> Column:
    """Flag the 25% of documents held out from classifier training for evaluation."""
    return (F.crc32(F.col("doc_id").cast("string")) % 4 == 2).alias("held_out")


def near_dedup(
    spark: SparkSession,
    data_dir: str,
    *,
    shingle_words: int = 3,
    threshold: float = 0.85,
) -> DataFrame:
    """Assign each document to a near-duplicate group and flag the one to keep per group."""
    documents = read(spark, data_dir, "documents")
    return near_duplicate_groups(
        documents, shingle_words=shingle_words, threshold=threshold
    )


def substring_dedup(
    spark: SparkSession, data_dir: str, *, window_words: int = 50
) -> DataFrame:
    """Count each document's words that duplicate earlier documents and hash the remaining words."""
    documents = read(spark, data_dir, "documents").select("doc_id", "text")
    normalised_text = F.trim(F.regexp_replace("kept_text", r"\s{2,}|[\x09-\x0D]", " "))
    return remove_repeated_passages(documents, window_words=window_words).select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(normalised_text, 256).alias("kept_sha256"),
    )


def decontamination(
    spark: SparkSession, data_dir: str, *, window_words: int = 13
) -> DataFrame:
    """Return each document's benchmark overlap and a digest of the matched item ids."""
    documents = read(spark, data_dir, "documents")
    benchmark = read(spark, data_dir, "benchmark")
    return find_contamination(documents, benchmark, window_words=window_words).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def token_counts(
    spark: SparkSession,
    data_dir: str,
    *,
    tokenizer: str = "byte_bpe_50k.json",
    limit: int = 512,
) -> DataFrame:
    """Count bytes and tokens per document and flag those with more than ``limit`` tokens."""
    return count_tokens(
        read(spark, data_dir, "documents"), load_vocabulary(tokenizer)
    ).select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        "n_tokens",
        (F.col("n_tokens") > limit).alias("over_limit"),
    )


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's predicted language, its probability and a low-confidence flag."""
    documents = read(spark, data_dir, "documents")
    model = train_language_model(documents.filter(~held_out()))
    return identify_language(documents, model).select(
        "doc_id", held_out(), "lang_pred", "score", "rejected"
    )


def toxicity(
    spark: SparkSession, data_dir: str, *, threshold: float = 0.5
) -> DataFrame:
    """Flag toxic documents using a classifier chain that predicts spam first.

    Documents labelled as low quality serve as the positive examples for spam.
    """
    documents = read(spark, data_dir, "documents").select("doc_id", "text")
    labels = read(spark, data_dir, "labels").selectExpr(
        "doc_id", "quality = 0 AS spam", "toxic"
    )
    chain = train_classifier_chain(
        documents, labels.filter(~held_out()), ["spam", "toxic"]
    )
    return score_toxicity(documents, chain).select(
        "doc_id",
        (F.col("toxic_score") >= threshold).alias("toxic"),
        "toxic_score",
        "spam_score",
        held_out(),
    )


def vector_search(
    spark: SparkSession, data_dir: str, *, k: int = 20, query_every: int = 20
) -> DataFrame:
    """Find ``k`` nearest neighbours of each embedding whose id is a multiple of ``query_every``."""
    embeddings = read(spark, data_dir, "embeddings")
    return nearest_neighbours(
        embeddings.filter(F.col("vec_id") % query_every == 0), embeddings, k=k
    )


def license_scan(
    spark: SparkSession, data_dir: str, *, min_coverage: float = 0.8
) -> DataFrame:
    """Return all license text matches and the best match for each document."""
    scanned = scan_licenses(
        read(spark, data_dir, "documents"), min_coverage=min_coverage
    )
    return scanned.select("doc_id", "license", "coverage", "matches")


def quality_scores(
    spark: SparkSession, data_dir: str, *, threshold: float = 0.7
) -> DataFrame:
    """Score each document's probability of high quality, predicting 1 at or above ``threshold``.

    Label rows are deduplicated. Duplicate documents are retained in both training and output.
    """
    documents = read(spark, data_dir, "documents").select("doc_id", "text")
    labels = (
        read(spark, data_dir, "labels").filter(~held_out()).select("doc_id", "quality")
    )
    # Compute the statistics before joining the labels to avoid shuffling the much larger texts.
    model = train_quality_model(
        with_statistics(documents).join(labels.distinct(), "doc_id")
    )
    return score_quality(documents, model).select(
        "doc_id",
        held_out(),
        "score",
        (F.col("score") >= threshold).cast("int").alias("predicted"),
    )


def sequence_packing(
    spark: SparkSession,
    data_dir: str,
    *,
    tokenizer: str = PACKING_TOKENIZER,
    max_tokens: int = SEQUENCE_TOKENS,
    end_id: int = EOS_TOKEN_ID,
) -> DataFrame:
    """Return each document piece's token checksum and position in a packed training sequence."""
    documents = read(spark, data_dir, "documents")
    vocabulary = load_vocabulary(tokenizer)
    pieces = split_into_pieces(
        documents, vocabulary, max_tokens=max_tokens, end_id=end_id
    )
    return pack(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), max_tokens)


def embedding_whitening(
    spark: SparkSession, data_dir: str, *, components: int = 4, grid: int = 256
) -> DataFrame:
    """Return the whitened coordinate and fit metrics per valid embedding and leading component.

    Values are quantised by rounding down to multiples of ``1 / grid``, and the quantised vectors
    are deduplicated before fitting so that duplicates do not bias the components. ``deviation`` is
    the squared distance from the mean of the ``n`` training vectors, multiplied by ``n`` squared.
    It is exact, or null on 64-bit overflow.
    """
    quantised_embedding = F.transform(
        "embedding", lambda x: F.floor(x.cast("double") * grid)
    )
    valid_df = read(spark, data_dir, "embeddings").filter(
        is_valid_vector(F.col("embedding"))
    )
    quantised_df = valid_df.select("vec_id", quantised_embedding.alias("embedding"))
    with temporary_stages():
        train_df = materialize(quantised_df.select("embedding").distinct())
        model = fit_whitening(train_df, components=components)
        error = identity_error(train_df, model)

    def square_deviation(value: Column, total: Column) -> Column:
        deviation = F.try_subtract(
            F.try_multiply(value, F.col("n")), total.try_cast("long")
        )
        return F.try_multiply(deviation, deviation)

    sums, variance_ratios = (
        F.lit(v.tolist()).cast("array<double>") for v in (model.sums, model.explained)
    )
    squares = F.zip_with("embedding", sums, square_deviation)
    return (
        whiten(quantised_df, model)
        .withColumn("n", F.lit(model.count).cast("long"))
        .withColumn(
            "deviation",
            F.aggregate(squares, F.expr("0L"), lambda acc, x: F.try_add(acc, x)),
        )
        .select("vec_id", "n", "deviation", F.posexplode_outer("whitened"))
        .filter("pos IS NOT NULL")
        .select(
            "vec_id",
            (F.col("pos") + 1).alias("component"),
            "n",
            "deviation",
            F.col("col").alias("whitened"),
            F.get(variance_ratios, "pos").alias("explained"),
            F.lit(error).alias("identity_error"),
        )
    )


def conversation_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return fault counts and the minimum-cost repair per conversation, or per part if split."""
    return repair_conversations(read(spark, data_dir, "conversations"))


def jaccard_join(
    spark: SparkSession,
    data_dir: str,
    *,
    shingle_words: int = 5,
    threshold: float = 0.8,
) -> DataFrame:
    """Assign each document to a group using an exact Jaccard similarity join on word n-grams."""
    documents = read(spark, data_dir, "documents")
    return jaccard_groups(documents, shingle_words=shingle_words, threshold=threshold)


JOBS = {
    job.__name__: job
    for job in (
        near_dedup,
        substring_dedup,
        decontamination,
        token_counts,
        language_id,
        toxicity,
        vector_search,
        license_scan,
        quality_scores,
        sequence_packing,
        embedding_whitening,
        conversation_repair,
        jaccard_join,
    )
}

"""Named queries that run the corpus operators on a folder of Parquet tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_position,
    col,
    concat_ws,
    expr,
    lit,
    sha2,
    size,
    sort_array,
    struct,
    transform,
)

from tallystar.llm.backoff import score_documents
from tallystar.llm.bpe_automaton import load_automaton, load_vocabulary_words
from tallystar.llm.compression_classifier import fit_classifier
from tallystar.llm.embedding_duplicates import find_embedding_duplicates
from tallystar.llm.guess_cost import GuessCostEstimator
from tallystar.llm.mixing import mix_sources
from tallystar.llm.near_duplicates import LshForestConfig, find_near_duplicates
from tallystar.llm.quality_rules import evaluate_quality
from tallystar.llm.repeated_passages import remove_repeated_passages
from tallystar.llm.secret_scan import FIXED_KINDS, KINDS, SecretScanner, find_secrets
from tallystar.llm.tokenization import encode_and_decode

# Favour recall: dropping a good document costs more than keeping a bad one.
MIN_QUALITY_SCORE = 0.3


def read_table(spark: SparkSession, folder: str, name: str = "documents") -> DataFrame:
    """Read the named Parquet table from ``folder``."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each document to a near-duplicate group using two-word shingles."""
    return find_near_duplicates(
        read_table(spark, folder), LshForestConfig(shingle_words=2)
    )


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's text statistics and whether it passes its language/source thresholds."""
    return evaluate_quality(read_table(spark, folder)).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "outliers",
    )


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's fixed-pattern secret counts and digest, plus the spans of all secrets.

    A fixed-pattern span covers the whole match, so an assignment's span includes the variable name.
    """

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda secret: secret["kind"].isin(*kinds))

    def to_sortable_span(secret: Column) -> Column:
        start = secret["match_start"]
        rank = array_position(lit(list(KINDS)), secret["kind"])
        span = concat_ws(":", secret["kind"], start, secret["stop"])
        return struct(start.alias("start"), rank.alias("rank"), span.alias("span"))

    def format_spans(secrets: Column) -> Column:
        return array_join(sort_array(transform(secrets, to_sortable_span))["span"], ",")

    return find_secrets(
        read_table(spark, folder),
        SecretScanner(GuessCostEstimator(load_vocabulary_words())),
    ).select(
        "doc_id",
        *(
            size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in FIXED_KINDS
        ),
        sha2(format_spans(filter_by_kind(*FIXED_KINDS)), 256).alias("base_sha256"),
        format_spans(col("secrets")).alias("spans"),
    )


def embedding_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return each vector's link count and duplicate group at a cosine similarity threshold of 0.9."""
    return find_embedding_duplicates(read_table(spark, folder, "embeddings"))


def repeated_passage_cuts(spark: SparkSession, folder: str) -> DataFrame:
    """Return how much of each document duplicates earlier ones, and a digest of the remaining text."""
    return remove_repeated_passages(read_table(spark, folder)).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - length(kept) AS n_removed",
        "CAST(size(removed) AS long) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def mixed_corpus(spark: SparkSession, folder: str) -> DataFrame:
    """Sample one shuffled epoch, weighting each source by the square root of its size."""
    return mix_sources(read_table(spark, folder), numbered=True)


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's probability of being good, holding out 20% of labels from training."""
    docs = read_table(spark, folder)
    is_held_out = expr("crc32(CAST(doc_id AS string)) % 5 = 0")
    train_labels = read_table(spark, folder, "labels").filter(~is_held_out)
    classifier = fit_classifier(
        docs, train_labels.selectExpr("doc_id", "quality AS label")
    )
    return classifier.score(docs).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "score",
        (col("score") >= MIN_QUALITY_SCORE).cast("int").alias("predicted"),
    )


def token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's token count and digests of its token IDs and decoded text."""
    return encode_and_decode(read_table(spark, folder), load_automaton()).selectExpr(
        "doc_id",
        "n_tokens",
        "sha2(tokens, 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def backoff_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's score and perplexity under a leave-one-out trigram model."""
    return score_documents(read_table(spark, folder))

"""Pipeline that turns raw documents into shuffled training tokens.

Each stage consumes the output of the previous one. All but the last preserve the input schema.
See the individual operators for how nulls, duplicate rows and empty tables are handled.

Run it as ``python corpus_pipeline.py FOLDER OUTPUT``, or with spark-submit.
"""

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession

from tallystar.llm.bpe_automaton import load_automaton, load_vocabulary_words
from tallystar.llm.guess_cost import GuessCostEstimator
from tallystar.llm.mixing import mix_sources
from tallystar.llm.near_duplicates import drop_near_duplicates
from tallystar.llm.quality_rules import filter_by_quality
from tallystar.llm.queries import read_table
from tallystar.llm.secret_scan import SecretScanner, redact_secrets
from tallystar.llm.tokenization import encode_and_decode
from tallystar.scratch import materialize
from tallystar.session import build_session

_BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"


def keep_sound_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that are too short, repetitive, or outliers for their language and source."""
    _limit_arrow_batch_size(spark)
    return filter_by_quality(docs)


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents that share 80% of their five-word shingles, keeping the first."""
    _limit_arrow_batch_size(spark)
    return drop_near_duplicates(docs)


def hide_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact keys and passwords, replacing them with a placeholder."""
    _limit_arrow_batch_size(spark)
    return redact_secrets(
        docs, SecretScanner(GuessCostEstimator(load_vocabulary_words()))
    )


def balance_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample large sources, upsample small ones and shuffle. Copies keep their ``doc_id``."""
    return mix_sources(docs)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's packed ``tokens``, with SHA-256 digests of the tokens and decoded text."""
    _limit_arrow_batch_size(spark)
    return encode_and_decode(docs, load_automaton()).selectExpr(
        "doc_id",
        "n_tokens",
        "sha2(tokens, 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
        "tokens",
    )


STAGES = [
    ("quality_rules", keep_sound_documents),
    ("near_duplicates", keep_one_of_each_group),
    ("secret_scan", hide_secrets),
    ("source_mixing", balance_sources),
    ("bpe_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents`` in ``sf_dir``, materializing each intermediate result."""
    docs = read_table(spark, sf_dir)
    *upstream_stages, (_, final_stage) = STAGES
    for _, stage in upstream_stages:
        docs = materialize(stage(spark, docs, sf_dir))
    return final_stage(spark, docs, sf_dir)


def _limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap the Arrow batch size, unless a limit is already configured.

    Executors retain off-heap buffers the size of their largest Arrow batch.
    """
    if spark.conf.get(_BATCH_BYTES, None) is None:
        spark.conf.set(_BATCH_BYTES, "8m")


if __name__ == "__main__":
    parser = ArgumentParser(
        description="Turn raw documents into shuffled training tokens."
    )
    parser.add_argument("folder", help="folder that holds documents.parquet")
    parser.add_argument("output", help="new folder for the tokens")
    args = parser.parse_args()
    run(build_session(), args.folder).write.parquet(args.output)

"""End-to-end tests for the five-stage corpus pipeline."""

import hashlib
import random

from pyspark.sql.functions import concat, lit

import corpus_pipeline
from tallystar.scratch import materialize
from tests.comparing import assert_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    replace_random_words,
    generate_random_text,
)


def test_stages_transform_rows_and_preserve_schema(spark, documents):
    rng = random.Random(16)
    clean_texts = [generate_random_text(rng, 150) for _ in range(40)]
    # The password and spam are synthetic test data.
    secret_text = f"{generate_random_text(rng, 50)} pwd: k8xVq0z!mW4"
    spam_text = generate_random_text(rng, 50).replace(" ", "$$$ ")
    texts = [
        *clean_texts,
        secret_text,
        spam_text,
        clean_texts[0],
        replace_random_words(rng, clean_texts[1], 1),
        *EDGE_CASE_TEXTS,
    ]
    docs = documents(
        texts, source=[("web", "web", None)[n % 3] for n in range(len(texts))]
    )

    results = [docs.union(docs.filter("doc_id = 5"))]
    for _, stage in corpus_pipeline.STAGES:
        results.append(materialize(stage(spark, results[-1], "")))
    _, filtered_df, deduplicated_df, redacted_df, mixed_df, tokenized_df = results

    assert all(result.dtypes == docs.dtypes for result in results[:-1])
    assert_rows(filtered_df.select("doc_id"), [[n] for n in (*range(41), 5, 42, 43)])
    assert_rows(deduplicated_df.select("doc_id"), [[n] for n in range(41)])
    expected_texts = dict(
        enumerate([*clean_texts, secret_text.replace("k8xVq0z!mW4", "<redacted>")])
    )
    assert_rows(redacted_df.select("doc_id", "text"), expected_texts.items())
    sampled_ids = [row.doc_id for row in mixed_df.collect()]
    assert len(sampled_ids) > len(set(sampled_ids)) > 0
    digests = [
        (n, hashlib.sha256(expected_texts[n].encode()).hexdigest()) for n in sampled_ids
    ]
    assert_rows(tokenized_df.select("doc_id", "decoded_sha256"), digests)


def test_pipeline_handles_invalid_utf8(spark, documents, tmp_path):
    texts = [generate_random_text(random.Random(seed), 30) for seed in range(10)]
    # The invalid bytes and password are synthetic test data.
    suffix = b" \xff\xc3 pwd: k8xVq0z!mW4"
    malformed_df = documents(texts).withColumn(
        "text", concat("text", lit(suffix).cast("string"))
    )
    malformed_df.write.parquet(f"{tmp_path}/documents.parquet")
    rows = corpus_pipeline.run(spark, str(tmp_path)).collect()
    expected_texts = [
        f"{texts[row.doc_id]} \ufffd\ufffd pwd: <redacted>".encode() for row in rows
    ]
    assert rows and [row.decoded_sha256 for row in rows] == [
        hashlib.sha256(text).hexdigest() for text in expected_texts
    ]


def test_empty_corpus_produces_no_tokens(spark, documents, tmp_path):
    documents([]).write.parquet(f"{tmp_path}/documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()

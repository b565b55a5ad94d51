"""Tests for the compression classifier, evaluated on held-out labels."""

import random
import zlib

import pytest

from tallystar.llm import queries
from tallystar.llm.compression_classifier import TrainingConfig, fit_classifier
from tests.comparing import assert_rows
from tests.llm.corpora import EDGE_CASE_TEXTS, generate_random_text

LABEL_SCHEMA = "doc_id long, label int"


def test_held_out_documents_are_ranked_and_calibrated(spark, data_dir):
    dataset_dir = str(data_dir / "sf0.1")
    labels = queries.read_table(spark, dataset_dir, "labels")
    rows = queries.quality_scores(spark, dataset_dir).join(labels, "doc_id").toPandas()
    assert list(rows.held_out) == [
        zlib.crc32(b"%d" % doc_id) % 5 == 0 for doc_id in rows.doc_id
    ]
    rows = rows[rows.held_out]
    positive_scores, negative_scores = (
        rows.score[rows.quality == label].to_numpy() for label in (1, 0)
    )
    assert (positive_scores[:, None] > negative_scores).mean() > 0.97
    assert (rows.predicted == rows.quality).mean() > 0.96
    assert rows.score.mean() == pytest.approx(rows.quality.mean(), abs=0.02)


def test_held_out_labels_do_not_affect_scores(spark, sample, tmp_path):
    flip_label_expr = (
        "IF(crc32(string(doc_id)) % 5 = 0, 1 - quality, quality) AS quality"
    )
    labels = queries.read_table(spark, sample, "labels").selectExpr(
        "doc_id", flip_label_expr
    )
    labels.write.parquet(f"{tmp_path}/labels.parquet")
    queries.read_table(spark, sample).repartition(5).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    expected = queries.quality_scores(spark, sample).collect()
    assert_rows(queries.quality_scores(spark, str(tmp_path)), expected)


def test_scoring_uses_full_text_and_handles_edge_cases(documents, table):
    rng = random.Random(10)

    def generate_spam(n_words: int) -> str:
        # Synthetic spam for this test.
        return " ".join(rng.choices(["BUY!!", "$$$", "CHEAP", ">>>", "NOW"], k=n_words))

    texts = [
        *(generate_random_text(rng, 80, 50) for _ in range(60)),
        *(generate_spam(80) for _ in range(60)),
        None,
        "",
    ]
    labels = [(n, int(n < 60)) for n in range(122)] + [
        (0, 1),
        (None, 1),
        (5, None),
        (999, 0),
    ]
    model = fit_classifier(
        documents(texts), table(LABEL_SCHEMA, *labels), TrainingConfig(max_texts=50)
    )

    unseen_texts = [
        generate_random_text(rng, 80, 50),
        generate_spam(80),
        f"{generate_random_text(rng, 5, 50)} {generate_spam(80)}",
        *EDGE_CASE_TEXTS,
    ]
    scores = model.score(documents(unseen_texts)).sort("doc_id").toPandas().score
    assert scores[0] > 0.9 and scores[1] < 0.1 and scores[2] < 0.3
    assert ((scores >= 0) & (scores <= 1)).all() and scores[3] == scores[4]


@pytest.mark.parametrize(
    "labels, score", [([], 0.5), ([(0, 1), (1, 1)], 0.75), ([(0, 0)], 1 / 3)]
)
def test_insufficient_labels_yield_constant_score(documents, table, labels, score):
    docs = documents(["some words", "other words", None])
    model = fit_classifier(docs, table(LABEL_SCHEMA, *labels))
    assert [row.score for row in model.score(docs).collect()] == pytest.approx(
        [score] * 3
    )
    assert model.score(documents([])).isEmpty()

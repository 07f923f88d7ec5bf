"""Test the co-trained quality classifier: held-out accuracy, calibration and pseudo-labelling across views."""

import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from marketscope.llm import quality
from marketscope.llm.quality import CoTrainingConfig
from marketscope.llm.quality_features import as_matrix, describe
from marketscope.llm.tables import keep, read_table
from tests.llm.support import create_documents_df, edge_case_rows, random_text
from tests.support import create_df, records, sample_data_dir

LABELS_SCHEMA = "doc_id bigint, quality int"


def test_held_out_scores_are_accurate_and_calibrated(spark):
    docs, labels = (
        read_table(spark, sample_data_dir("sf0.01"), name)
        for name in ("documents", "labels")
    )
    scores = quality.score_quality(docs, labels.where("doc_id % 2 = 0"))
    y_true, y_pred, y_score = np.array(
        records(
            scores.join(labels.where("doc_id % 2 = 1"), "doc_id"),
            "quality",
            "keep",
            "score",
        )
    ).T
    assert scores.count() == docs.count()
    assert y_pred[y_true == 1].mean() > 0.97 and y_pred[y_true == 0].mean() < 0.15
    assert np.mean((y_score - y_true) ** 2) < 0.03 and y_score.mean() == pytest.approx(
        y_true.mean(), abs=0.04
    )


def test_co_training_improves_metadata_view_on_unlabelled_sources(spark):
    # Synthetic pages that differ only in vocabulary and source. Two sources have no labels.
    rng = random.Random(1)
    # Pad words to the same length so that page size does not leak the label.
    vocabularies = [
        [word.ljust(7, "e") for word in random_text(rng, 40).split()] for _ in range(2)
    ]
    sources = ["known spam", "known press", "new spam", "new press"]
    rows = [
        (n, " ".join(rng.choices(vocabularies[n % 2], k=80)), "en", sources[n % 4])
        for n in range(800)
    ]
    features = keep(
        quality.extract_document_features(create_documents_df(spark, rows)), "features"
    )
    labels = create_df(
        spark, LABELS_SCHEMA, [(n, n % 2) for n in range(800) if n % 4 < 2]
    )

    def accuracy_on_new_sources(rounds: int) -> float:
        model = quality.co_train(
            features, labels, CoTrainingConfig(max_labelled=300, rounds=rounds)
        )
        assert sum(model.pseudo_labels.values()) <= rounds * 150
        is_correct = (F.col("metadata_score") > 0.5).cast("int") == F.col("doc_id") % 2
        return (
            quality.apply_model(features, model)
            .where("doc_id % 4 > 1")
            .agg(F.avg(is_correct.cast("int")))
            .first()[0]
        )

    baseline_accuracy = accuracy_on_new_sources(0)
    co_trained_accuracy = accuracy_on_new_sources(2)
    assert baseline_accuracy < 0.9 and co_trained_accuracy > 0.99


def test_calibration_weights_views_by_marginal_contribution():
    rng = np.random.default_rng(0)
    labels = rng.random(5000) < 0.5
    first, second = 2 * rng.normal(np.where(labels, 1, -1), size=(2, len(labels)))
    for views, expected in [
        ([first, second], [1, 1]),
        ([first, first], [0.5, 0.5]),
        ([first, -second], [1, 0]),
    ]:
        assert quality._calibrate(np.column_stack(views), labels, 0.3) == pytest.approx(
            [*expected, 0], abs=0.1
        )


def test_handles_edge_case_rows_and_labels_and_drops_rejected_rows(spark):
    rng = random.Random(2)
    rows = [
        (n, random_text(rng, 60) + "." if n % 3 else "$$$ BUY !!! " * 30, "en", "web")
        for n in range(90)
    ] + edge_case_rows()
    edge_case_labels = [(None, 1), (1, None), (2, 0), (2, 1), (777, 0)]
    labels = create_df(
        spark, LABELS_SCHEMA, [(n, min(1, n % 3)) for n in range(60)] + edge_case_labels
    )
    docs = create_documents_df(spark, rows)
    config = CoTrainingConfig(rounds=1)
    scores = records(
        quality.score_quality(docs, labels, settings=config), "doc_id", "keep", "score"
    )
    assert len(scores) == len(rows) and all(0 <= score <= 1 for *_, score in scores)
    assert [is_kept for _, is_kept, _ in scores[:90]] == [n % 3 > 0 for n in range(90)]

    filtered_df = quality.drop_low_quality(docs.repartition(2), labels, settings=config)
    assert filtered_df.columns == docs.columns
    assert records(filtered_df, "doc_id") == [
        (doc_id,) for doc_id, is_kept, _ in scores if is_kept
    ]


@pytest.mark.parametrize("labels", [[], [(1, 0)]], ids=["no labels", "one class"])
def test_keeps_all_documents_when_labels_have_fewer_than_two_classes(spark, labels):
    scores = quality.score_quality(
        create_documents_df(spark, [(1, "a"), (2, None)]),
        create_df(spark, LABELS_SCHEMA, labels),
    )
    assert records(scores, "doc_id", "keep", "score") == [
        (1, True, 0.5),
        (2, True, 0.5),
    ]


def test_trains_with_one_label_per_class(spark):
    docs = create_documents_df(spark, [(1, "a"), (2, None)])
    labels = create_df(spark, LABELS_SCHEMA, [(1, 1), (2, 0)])
    assert (
        quality.score_quality(docs, labels, settings=CoTrainingConfig(rounds=1))
        .where("score BETWEEN 0 AND 1")
        .count()
        == 2
    )


def extract_feature_views(
    text: str | None, language: str | None = None, source: str | None = None
) -> dict[str, np.ndarray]:
    views = describe(
        *(pa.array([value], pa.string()) for value in (text, language, source))
    )
    return {
        view: np.append(as_matrix(views.field(view))[0], 1)
        for view in ("content", "metadata")
    }


def test_metadata_features_are_equal_for_texts_with_same_layout():
    fluent = extract_feature_views("It rained all day.\nNobody went out.  ")
    junk = extract_feature_views("$" * 18 + "\n" + "$" * 18)
    assert np.array_equal(fluent["metadata"], junk["metadata"])
    assert not np.array_equal(fluent["content"], junk["content"])


def test_logistic_fit_matches_gradient_descent():
    rng = np.random.default_rng(1)
    features = rng.normal(size=(200, 4))
    targets = (features @ [2, -1, 0, 0.5] + rng.logistic(size=200) > 0.5).astype(float)
    design = np.column_stack([features, np.ones(200)])
    weights = np.zeros(5)
    for _ in range(5000):
        weights -= 0.01 * (
            design.T @ (1 / (1 + np.exp(-design @ weights)) - targets)
            + [*[0.3] * 4, 1e-3] * weights
        )
    assert quality._fit_logistic(features, targets, 0.3) == pytest.approx(
        weights, abs=0.01
    )


def test_batch_scores_match_per_document_scores(spark):
    rng = random.Random(3)
    rows = [
        (n, random_text(rng, 5 + n) + "." * (n % 2), "en", f"source {n % 5}")
        for n in range(60)
    ] + [(60, None)]
    features = keep(
        quality.extract_document_features(create_documents_df(spark, rows)), "features"
    )
    model = quality.co_train(
        features,
        create_df(spark, LABELS_SCHEMA, [(n, n % 2) for n in range(40)]),
        CoTrainingConfig(rounds=1),
    )
    expected = []
    for views in (extract_feature_views(*row[1:]) for row in rows):
        logit = model.blend @ [
            *(vector @ model.weights[view] for view, vector in views.items()),
            1,
        ]
        expected.append(1 / (1 + np.exp(-logit)))
    actual = records(quality.apply_model(features, model), "doc_id", "score")
    assert [score for _, score in actual] == pytest.approx(expected, abs=1e-5)

"""Tests for language identification: gradient checks, held-out accuracy and full-text coverage."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from marketscope.llm import gru, queries
from marketscope.llm.language_id import (
    identify_languages,
    add_language_spans,
    train_language_model,
)
from marketscope.llm.tables import read_table
from tests.llm.support import create_documents_df, edge_case_rows
from tests.support import records, sample_data_dir

# Two synthetic languages share an alphabet and differ only in letter order; the third uses a different script.
SYLLABLES = {
    "up": ["abc", "def", "ghi"],
    "down": ["cba", "fed", "ihg"],
    "greek": ["αβ", "γδ", "εζ"],
}


def generate_text(rng: random.Random, language: str, n_words: int) -> str:
    return " ".join(
        "".join(rng.choices(SYLLABLES[language], k=2)) for _ in range(n_words)
    )


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(1)
    rows = [
        (n, generate_text(rng, language, 40), language)
        for n, language in enumerate(list(SYLLABLES) * 20)
    ]
    invalid_rows = [(100, None, "void"), (101, "12 34", "digits"), (102, "abc", None)]
    return train_language_model(
        create_documents_df(spark, rows + invalid_rows), steps=80
    )


def test_backpropagation_matches_numerical_gradients():
    rng = np.random.default_rng(0)
    network = gru.BiGRUWeights(
        *(weights.astype(np.float64) for weights in gru.init_weights(3, 4, rng))
    )
    windows = rng.integers(3, size=(6, 2))
    labels = np.array([2, 0])
    windows[4:, 1] = gru.PAD_TOKEN

    def compute_loss() -> float:
        return -np.log(gru.predict_probabilities(network, windows)[:, labels, [0, 1]])[
            windows != gru.PAD_TOKEN
        ].mean()

    for weights, gradients in zip(
        network, gru.compute_gradients(network, windows, labels)
    ):
        for index in (index for index in np.ndindex(weights.shape) if max(index) < 4):
            weights[index] += 1e-5
            loss_plus = compute_loss()
            weights[index] -= 2e-5
            loss_minus = compute_loss()
            weights[index] += 1e-5
            assert gradients[index] == pytest.approx(
                (loss_plus - loss_minus) / 2e-5, abs=1e-8
            )


def test_padding_does_not_affect_predictions():
    network = gru.init_weights(2, 4, np.random.default_rng(0))
    padded = np.array([[7], [9], [gru.PAD_TOKEN], [gru.PAD_TOKEN]])
    assert gru.predict_probabilities(network, padded)[:2] == pytest.approx(
        gru.predict_probabilities(network, padded[:2])
    )


def test_prediction_uses_byte_order_and_full_text(spark, model):
    rng = random.Random(2)
    rows = [
        (n, generate_text(rng, language, 5)) for n, language in enumerate(SYLLABLES)
    ]
    rows.append(
        (3, generate_text(rng, "up", 3000) + " " + generate_text(rng, "down", 9000))
    )
    predictions = records(
        identify_languages(create_documents_df(spark, rows), model),
        "doc_id",
        "lang_pred",
        "score",
    )
    assert model.languages == sorted(SYLLABLES)
    assert [language for _, language, _ in predictions] == [*SYLLABLES, "down"]
    assert predictions[3][2] == pytest.approx(0.75, abs=0.05)


def test_spans_cover_mixed_text_and_detect_language_boundary(spark, model):
    up_text = generate_text(random.Random(3), "up", 50)
    greek_text = generate_text(random.Random(4), "greek", 50)
    spans_by_doc = dict(
        records(
            add_language_spans(
                create_documents_df(spark, [(0, None), (1, up_text + greek_text)], 1),
                model,
            ),
            "doc_id",
            "spans",
        )
    )
    labels = [
        span["lang"]
        for span in spans_by_doc[1]
        for _ in range(span["start"], span["end"])
    ]
    expected_labels = ["up"] * len(up_text) + ["greek"] * len(greek_text.encode())
    assert spans_by_doc[0] == []
    assert (
        np.mean(
            [
                label == expected
                for label, expected in zip(labels, expected_labels, strict=True)
            ]
        )
        > 0.95
    )


def test_edge_case_rows_get_language_only_if_text_has_letters(spark, model):
    predictions = records(
        identify_languages(create_documents_df(spark, edge_case_rows()), model),
        "text",
        "lang_pred",
        "score",
    )
    assert len(predictions) == len(edge_case_rows())
    for text, language, score in predictions:
        if any(map(str.isalpha, text or "")):
            assert language in SYLLABLES and 1 / 3 <= score <= 1
        else:
            assert (language, score) == ("und", 0.0)
    assert identify_languages(create_documents_df(spark, []), model).isEmpty()


def test_model_trained_without_labels_predicts_undetermined(spark):
    docs_df = create_documents_df(spark, [(1, "abc")])
    assert records(
        identify_languages(docs_df, train_language_model(docs_df)), "lang_pred", "score"
    ) == [("und", 0.0)]


def test_accuracy_on_held_out_documents(spark):
    labels_df = read_table(spark, sample_data_dir("sf0.01"), "documents").select(
        "doc_id", "lang"
    )
    held_out_df = (
        queries.document_languages(spark, sample_data_dir("sf0.01"))
        .where("held_out")
        .join(labels_df, "doc_id")
    )
    count, accuracy = held_out_df.agg(
        F.count("*"), F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))
    ).first()
    assert count > 200 and accuracy > 0.98


def test_training_windows_are_sampled_across_long_text(spark, monkeypatch):
    captured_windows = []
    monkeypatch.setattr(
        "marketscope.llm.language_id.train",
        lambda windows, *_: captured_windows.extend(windows),
    )
    train_language_model(
        create_documents_df(
            spark, [(1, "".join(letter * 50_000 for letter in "abcdefgh"), "xx")]
        )
    )
    assert set(map(len, captured_windows)) == {64} and set(
        b"".join(captured_windows)
    ) == set(b"abcdefgh")


def reference_probabilities(model, text: str) -> np.ndarray:
    """Compute pooled language probabilities byte by byte using the standard GRU equations."""
    data = text.encode()
    network = model.network
    total = 0
    for start in range(0, len(data), model.window):
        window = list(enumerate(data[start : start + model.window]))
        logits = np.tile(network.bias.T.astype(float), (len(window), 1))
        for inputs, recurrent, readout, steps in zip(
            *network[:3], (window, window[::-1])
        ):
            state = np.zeros(recurrent.shape[-1])
            for timestep, byte in steps:
                reset, update = (
                    1 / (1 + np.exp(-inputs[gate, byte] - state @ recurrent[gate]))
                    for gate in (0, 1)
                )
                state = update * state + (1 - update) * np.tanh(
                    inputs[2, byte] + reset * (state @ recurrent[2])
                )
                logits[timestep] += readout @ state
        exp_logits = np.exp(
            logits[[byte > 127 or chr(byte).isalpha() for _, byte in window]]
        )
        total = total + (exp_logits / exp_logits.sum(axis=1, keepdims=True)).sum(axis=0)
    return total / total.sum()


def test_predictions_match_reference_implementation(spark, model):
    rng = random.Random(5)
    texts = [
        ", 12 ".join(
            generate_text(rng, language, rng.randint(1, 25)) for language in SYLLABLES
        )
        for _ in range(20)
    ]
    predictions = records(
        identify_languages(create_documents_df(spark, enumerate(texts)), model),
        "doc_id",
        "lang_pred",
        "score",
    )
    for (_, language, score), probs in zip(
        predictions,
        (reference_probabilities(model, text) for text in texts),
        strict=True,
    ):
        assert language == model.languages[probs.argmax()] and score == pytest.approx(
            probs.max(), abs=1e-4
        )


def test_breaks_ties_alphabetically(spark, model):
    zero_weight_model = model._replace(
        network=gru.BiGRUWeights(*map(np.zeros_like, model.network))
    )
    assert records(
        identify_languages(create_documents_df(spark, [(1, "abc")]), zero_weight_model),
        "lang_pred",
    ) == [("down",)]

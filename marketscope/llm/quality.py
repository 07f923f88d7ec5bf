"""Document quality classifier trained with co-training (Blum and Mitchell, 1998).

One logistic regression model uses content features and another uses page metadata. Both are first fitted on the
labelled documents. In each round, both score the remaining documents, and a sample of each model's confident
predictions becomes pseudo-labels for the other. Each model is calibrated on out-of-fold predictions, and the final
score comes from a weighted sum of their log odds.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from marketscope.llm.quality_features import as_matrix, describe
from marketscope.llm.tables import (
    ROW_KEY,
    bounded_sample,
    keep,
    filter_by_row_key,
    row_key,
    limit_arrow_batch_size,
    uniform,
)
from marketscope.sources.scratch import staging

_VIEWS = ("content", "metadata")
_NUM_FOLDS = 3


class CoTrainingConfig(NamedTuple):
    """Co-training hyperparameters.

    At most ``max_labelled`` + ``rounds`` * ``max_exchanged`` feature vectors are collected to the driver. Each round
    is also capped at half the number of labelled documents, so that pseudo-labels do not overwhelm the true labels.
    """

    max_labelled: int = 8000
    rounds: int = 3
    max_exchanged: int = 1000
    confidence: float = 0.95
    ridge: float = 0.3
    seed: int = 0


class QualityModel(NamedTuple):
    """Per-view ``weights`` that produce calibrated log odds, and the ``blend`` weights that combine them.

    The intercept is the last element of each weight vector. ``pseudo_labels`` holds the number of pseudo-labelled
    documents that each view received from the other.
    """

    weights: dict[str, np.ndarray]
    blend: np.ndarray
    pseudo_labels: dict[str, int]


def _compute_margins(features: np.ndarray, weights: np.ndarray) -> np.ndarray:
    return features @ weights[:-1] + weights[-1]


def _fit_logistic(
    features: np.ndarray, targets: np.ndarray, ridge: float
) -> np.ndarray:
    """Fit an L2-regularized logistic regression using Newton's method with backtracking line search."""
    design = np.column_stack([features, np.ones(len(features))])
    penalty = np.append(np.full(features.shape[1], ridge), 1e-3)

    def compute_loss(weights: np.ndarray) -> float:
        margins = design @ weights
        return (
            np.logaddexp(0, margins) - targets * margins
        ).sum() + penalty @ weights**2 / 2

    weights = np.zeros(design.shape[1])
    for _ in range(50):
        probs = (1 + np.tanh(design @ weights / 2)) / 2
        gradient = design.T @ (probs - targets) + penalty * weights
        weighted_design = design * np.sqrt(probs * (1 - probs))[:, None]
        step = np.linalg.solve(
            weighted_design.T @ weighted_design + np.diag(penalty), gradient
        )
        if gradient @ step < 1e-4:
            break
        while compute_loss(weights - step) > compute_loss(weights):
            step /= 2
        weights = weights - step
    return weights


def _calibrate(margins: np.ndarray, labels: np.ndarray, ridge: float) -> np.ndarray:
    """Fit Platt scaling on the margin columns. Columns with a negative weight are zeroed and the model is refitted."""
    n_positive = labels.sum()
    n_negative = len(labels) - labels.sum()
    smoothed_targets = np.where(
        labels, (n_positive + 1) / (n_positive + 2), 1 / (n_negative + 2)
    )
    while ((weights := _fit_logistic(margins, smoothed_targets, ridge))[:-1] < 0).any():
        margins = margins * (weights[:-1] >= 0)
    return weights


def _fit_view(
    view: str, labelled: list[Row], pseudo_labelled: list[Row], ridge: float
) -> tuple[np.ndarray, np.ndarray]:
    """Fit one view and return its calibrated weights and the out-of-fold log odds of each labelled document."""
    rows = labelled + pseudo_labelled
    features = as_matrix(pa.array([row[view] for row in rows]))
    targets = np.array([row.good for row in rows], float)
    labels = targets[: len(labelled)]
    # Folds are stratified by class. Pseudo-labels get fold -1, so they are used in every fit but never for calibration.
    fold = np.append(
        np.argsort(np.argsort(labels, kind="stable")) % _NUM_FOLDS,
        np.full(len(pseudo_labelled), -1),
    )
    fold_weights = [
        _fit_logistic(features[fold != k], targets[fold != k], ridge)
        for k in range(_NUM_FOLDS)
    ]
    oof_margins = np.choose(
        fold[: len(labels)],
        [_compute_margins(features[: len(labels)], w) for w in fold_weights],
    )
    scale, shift = _calibrate(oof_margins[:, None], labels, ridge)
    weights = np.mean(fold_weights, axis=0) * scale
    weights[-1] += shift
    return weights, oof_margins * scale + shift


def _with_log_odds(features_df: DataFrame, weights: dict[str, np.ndarray]) -> DataFrame:
    """Add an ``odds`` struct column with each view's calibrated log odds that the document is good."""

    @F.arrow_udf("content double, metadata double")
    def log_odds_udf(content: pa.Array, metadata: pa.Array) -> pa.Array:
        log_odds = [
            _compute_margins(as_matrix(vectors), weights[view])
            for view, vectors in zip(_VIEWS, (content, metadata))
        ]
        return pa.StructArray.from_arrays(
            [pa.array(values.round(6)) for values in log_odds], _VIEWS
        )

    return features_df.withColumn("odds", log_odds_udf(*_VIEWS))


def _generate_pseudo_labels(
    unlabelled_df: DataFrame, weights: dict[str, np.ndarray], confidence: float
) -> DataFrame:
    """Emit a pseudo-label wherever the teacher view is confident and the student view does not confidently disagree.

    The ``pupil`` column names the student view.
    """
    min_log_odds = float(np.log(confidence / (1 - confidence)))
    label_cols = []
    for teacher, student in (_VIEWS, _VIEWS[::-1]):
        teacher_odds = F.col("odds")[teacher]
        student_odds = F.col("odds")[student]
        is_eligible = (F.abs(teacher_odds) >= min_log_odds) & (
            student_odds * F.signum(teacher_odds) > -min_log_odds
        )
        label_cols.append(
            F.when(
                is_eligible,
                F.struct(
                    F.lit(student).alias("pupil"), (teacher_odds > 0).alias("good")
                ),
            )
        )
    return _with_log_odds(unlabelled_df, weights).select(
        "*", F.inline(F.array_compact(F.array(*label_cols)))
    )


def extract_document_features(docs: DataFrame) -> DataFrame:
    """Return the ``doc_id``, row key and both feature views of each row.

    Materialize the result before training, which reads it in every round.
    """
    limit_arrow_batch_size(docs.sparkSession)
    views_col = F.arrow_udf(describe, "content binary, metadata binary")(
        "text", "lang", "source"
    )
    return docs.select("doc_id", *row_key(docs), views_col.alias("views")).select(
        "doc_id", *ROW_KEY, "views.*"
    )


def co_train(
    features_df: DataFrame,
    labels_df: DataFrame,
    settings: CoTrainingConfig = CoTrainingConfig(),
) -> QualityModel | None:
    """Train a model on the output of ``extract_document_features`` and labels (``doc_id``, ``quality`` 0 or 1).

    Null labels and labels for unknown ids are ignored. Multiple labels for one id are resolved by majority vote, with
    ties counted as good. Returns None unless the training sample contains both a good and a bad document.
    """
    votes_df = (
        labels_df.groupBy("doc_id")
        .agg((F.avg(F.col("quality").cast("double")) >= 0.5).alias("good"))
        .dropna()
    )
    eligible_df = (
        features_df.select("doc_id", *ROW_KEY)
        .distinct()
        .join(votes_df, "doc_id")
        .select(*ROW_KEY, "good")
    )
    sample_rows = bounded_sample(
        eligible_df, settings.max_labelled, uniform("version", F.lit(settings.seed))
    )
    if len({row.good for row in sample_rows}) < 2:
        return None
    sample_df = F.broadcast(
        features_df.sparkSession.createDataFrame(
            pa.Table.from_pylist([row.asDict() for row in sample_rows])
        )
    )
    labelled = sorted(
        features_df.join(sample_df, ROW_KEY).dropDuplicates(ROW_KEY).collect(),
        key=lambda row: row.version,
    )
    unlabelled_df = features_df.join(sample_df, ROW_KEY, "left_anti")

    pseudo_labelled: dict[str, dict[int, Row]] = {view: {} for view in _VIEWS}
    for round_idx in range(settings.rounds + 1):
        view_weights, oof_log_odds = zip(
            *(
                _fit_view(
                    view, labelled, list(pseudo_labelled[view].values()), settings.ridge
                )
                for view in _VIEWS
            )
        )
        weights = dict(zip(_VIEWS, view_weights))
        if round_idx < settings.rounds:
            candidates_df = _generate_pseudo_labels(
                unlabelled_df, weights, settings.confidence
            )
            sample_key = uniform(
                "version", "pupil", F.lit(settings.seed), F.lit(round_idx)
            )
            sample_size = min(settings.max_exchanged, len(labelled) // 2)
            for row in bounded_sample(
                candidates_df,
                sample_size,
                sample_key,
                F.concat("pupil", F.col("good").cast("string")),
            ):
                pseudo_labelled[row.pupil][row.version] = row
    # The views are correlated, so fit blend weights instead of summing their log odds.
    blend = _calibrate(
        np.column_stack(oof_log_odds),
        np.array([row.good for row in labelled]),
        settings.ridge,
    )
    return QualityModel(
        weights, blend, {view: len(pseudo_labelled[view]) for view in _VIEWS}
    )


def apply_model(
    features_df: DataFrame, model: QualityModel | None, threshold: float = 0.5
) -> DataFrame:
    """Replace the feature columns with ``score``, ``content_score`` and ``metadata_score``.

    Each is a probability that the document is good, or 0.5 if ``model`` is None. The ``keep`` column is true when
    ``score`` is at least the threshold.
    """
    if model is None:
        scored_df = features_df.withColumn(
            "odds", F.struct(*[F.lit(0.0).alias(view) for view in _VIEWS])
        )
        blend = [0.0] * 3
    else:
        scored_df = _with_log_odds(features_df, model.weights)
        blend = model.blend.tolist()
    content_odds = F.col("odds.content")
    metadata_odds = F.col("odds.metadata")
    blended_odds = content_odds * blend[0] + metadata_odds * blend[1] + blend[2]
    log_odds = {
        "score": blended_odds,
        "content_score": content_odds,
        "metadata_score": metadata_odds,
    }
    scored_df = scored_df.withColumns(
        {name: (1 + F.tanh(value / 2)) / 2 for name, value in log_odds.items()}
    )
    return scored_df.drop("odds", *_VIEWS).withColumn(
        "keep", F.col("score") >= threshold
    )


def _train_and_score(
    docs: DataFrame, labels_df: DataFrame, threshold: float, settings: CoTrainingConfig
) -> DataFrame:
    with staging(docs.sparkSession) as stage:
        features_df = stage(extract_document_features(docs))
        return keep(
            apply_model(
                features_df, co_train(features_df, labels_df, settings), threshold
            ),
            "quality",
        )


def score_quality(
    docs: DataFrame,
    labels_df: DataFrame,
    threshold: float = 0.5,
    settings: CoTrainingConfig = CoTrainingConfig(),
) -> DataFrame:
    """Co-train on ``docs`` and score each row, returning ``doc_id`` and the columns added by ``apply_model``.

    Each text is read once, in full. Null text is treated as empty, duplicate rows are preserved, and columns other
    than ``doc_id``, ``text``, ``lang`` and ``source`` are ignored. Empty input gives empty output.
    """
    return _train_and_score(docs, labels_df, threshold, settings).drop(*ROW_KEY)


def drop_low_quality(
    docs: DataFrame,
    labels_df: DataFrame,
    threshold: float = 0.5,
    settings: CoTrainingConfig = CoTrainingConfig(),
) -> DataFrame:
    """Return the rows that ``score_quality`` marks as ``keep``, with all their original columns.

    Rows with the same id and text are kept or dropped together.
    """
    return filter_by_row_key(
        docs,
        _train_and_score(docs, labels_df, threshold, settings).where("NOT keep"),
        "left_anti",
    )

"""Estimation jobs that persist state between runs: a trained model and daily sketches."""

from pyspark.ml.classification import LogisticRegressionModel
from pyspark.sql import SparkSession

from marketscope.analysis import hit_model, visibility
from marketscope.analysis.inputs import MarketData
from marketscope.sources.landing import unread
from marketscope.sources.store import Store

_MODEL_FOLDER = "hit_model"
_SUMMARIZED_FILES = "summarized_files"


def load_hit_model(store: Store) -> LogisticRegressionModel:
    """Load the model most recently saved by ``run_hit_model``."""
    return LogisticRegressionModel.load(store.note(_MODEL_FOLDER))


def run_hit_model(
    spark: SparkSession, input_dir: str, output_dir: str, *, reuse_model: bool = False
) -> Store:
    """Train the hit model on the archive and save it, then score the live apps and evaluate the predictions.

    With ``reuse_model``, training is skipped if a saved model exists.
    """
    data = MarketData(spark, input_dir)
    store = Store(spark, output_dir)
    if not (reuse_model and store.note(_MODEL_FOLDER)):
        model_dir = store.new_folder(_MODEL_FOLDER)
        hit_model.train(data.archive).save(model_dir)
        store.commit(notes={_MODEL_FOLDER: model_dir})
    store.commit(
        replace={"hit_scores": hit_model.score(load_hit_model(store), data.live)}
    )
    store.commit(
        replace={
            "hit_model_quality": hit_model.evaluate_predictions(
                store.read("hit_scores")
            )
        }
    )
    return store


def run_keyword_reach(spark: SparkSession, input_dir: str, output_dir: str) -> Store:
    """Append daily reach sketches for the signal files added since the last run, then merge all sketches.

    Signals are append-only, so processed files need not be read again. If a processed file is missing, the table
    was rewritten and the sketches are rebuilt from scratch.
    """
    source = Store(spark, input_dir)
    store = Store(spark, output_dir)
    signal_files = source.listing("discovery_signals")
    if (
        not store.has(_SUMMARIZED_FILES)
        or not store.read(_SUMMARIZED_FILES).subtract(signal_files).isEmpty()
    ):
        sketches = visibility.daily_reach(source.read("discovery_signals"))
        store.commit(replace={"daily_reach": sketches, _SUMMARIZED_FILES: signal_files})
    elif (
        batch := unread(source, "discovery_signals", store, _SUMMARIZED_FILES)
    ).receipt:
        store.commit(
            append={"daily_reach": visibility.daily_reach(batch.rows), **batch.receipt}
        )
    store.commit(
        replace={"reach": visibility.merge_reach_sketches(store.read("daily_reach"))}
    )
    return store

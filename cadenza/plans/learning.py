"""Hand labels and the learned candidate matcher; each job takes (spark, root).

The trained model is saved under the warehouse so that scoring reuses it;
scoring trains and saves it first when none is stored yet.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession

from cadenza.functions.storage import default_warehouse, hadoop_path_exists, reliable_checkpoint
from cadenza.operators import labeling
from cadenza.plans.layers import Songbook

MODEL_NAME = "models/candidate_matcher"


def _model_path(spark: SparkSession, root: str, warehouse: str | None) -> str:
    return f"{(warehouse or default_warehouse(spark, root)).rstrip('/')}/{MODEL_NAME}"


def _features(book: Songbook) -> DataFrame:
    return labeling.candidate_features(book.judged, book.table("artist_attributes"))


def label_agreement(spark: SparkSession, root: str) -> DataFrame:
    """Repeated hand labels of one candidate and whether they agree."""
    return labeling.label_agreement(Songbook(spark, root).table("match_labels"))


def train_candidate_matcher(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Train the matcher on labelled pairs, save it and report held-out predictions."""
    book = Songbook(spark, root)
    features = _features(book).persist()
    model, labelled = labeling.train_matcher(features, book.table("match_labels"))
    model.write().overwrite().save(_model_path(spark, root, warehouse))
    predictions = reliable_checkpoint(labeling.held_out_predictions(model, labelled))
    features.unpersist()
    return predictions


def score_candidates(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Score every distinct candidate pair with the stored (or freshly trained) matcher."""
    book = Songbook(spark, root)
    path = _model_path(spark, root, warehouse)
    features = _features(book).persist()
    if hadoop_path_exists(spark, path):
        model = PipelineModel.load(path)
    else:
        model, _ = labeling.train_matcher(features, book.table("match_labels"))
        model.write().overwrite().save(path)
    scores = reliable_checkpoint(labeling.score_candidates(model, features))
    features.unpersist()
    return scores


def sample_candidates_for_labeling(spark: SparkSession, root: str, n: int = 200, seed: int = 0) -> DataFrame:
    """Stratified random sample of unlabelled candidates per verdict."""
    book = Songbook(spark, root)
    return labeling.sample_for_labeling(book.judged, book.table("match_labels"), n, seed)

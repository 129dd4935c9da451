"""Quality scores of documents, learned from labelled ones."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadenza.llm.classifier import FITTED_TEXTS, TextClassifier


def quality_scores(docs: DataFrame, labelled: DataFrame, most: int = FITTED_TEXTS) -> DataFrame:
    """Add `score`, the probability that a document's label is 1.

    `docs` has doc_id and text, of which only the text counts; `labelled` has
    doc_id and label (0 or 1). NULL and empty texts are scored as empty. A
    column named score is replaced. An empty table stays empty. Without labelled
    texts nothing is known, and every score is 0.5.
    """
    if docs.isEmpty():
        return docs.drop("score").withColumn("score", F.lit(None).cast("double"))
    model = TextClassifier.fitted(docs, labelled, most)
    if model is None:
        return docs.drop("score").withColumn("score", F.lit(0.5))
    scored = model.probabilities(docs.drop("score"), "label_probabilities")
    at = model.classes.index(1) if 1 in model.classes else None
    score = F.lit(0.0) if at is None else F.col("label_probabilities")[at]
    return scored.withColumn("score", score).drop("label_probabilities")

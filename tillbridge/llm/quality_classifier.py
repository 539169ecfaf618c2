"""Score document quality with gradient-boosted trees trained on full-text statistics."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbridge.llm.boosted_trees import BoostingParams, Forest, fit_forest
from tillbridge.llm.corpus import (
    Columns,
    bounded_sample,
    document_id,
    map_text_chunks,
    sanitized_text,
)
from tillbridge.llm.statistics import TextStatistics
from tillbridge.sources.workspace import materialize

MAX_TRAINING_ROWS = 100_000


def _compute_features(chunk: pa.RecordBatch) -> Columns:
    matrix = np.column_stack(
        list(TextStatistics(chunk["text"]).features().values())
    ).astype(np.float32)
    offsets = np.arange(0, matrix.size + 1, matrix.shape[1], dtype=np.int32)
    return {
        "doc_id": chunk["doc_id"],
        "features": pa.ListArray.from_arrays(offsets, matrix.ravel()),
    }


def _to_feature_matrix(features: pa.Array) -> np.ndarray:
    values = features.flatten().to_numpy()
    return values.reshape(len(features), len(values) // max(len(features), 1))


def extract_features(docs_df: DataFrame) -> DataFrame:
    """Return ``doc_id`` and ``features`` for each document, materialized for reuse in training and scoring.

    Features depend only on the text. A null or empty text yields an all-zero feature vector.
    """
    texts_df = docs_df.select(document_id(), sanitized_text())
    return materialize(
        map_text_chunks(
            texts_df, _compute_features, "doc_id BIGINT, features ARRAY<FLOAT>"
        )
    )


def train_quality_model(
    features_df: DataFrame,
    labels: DataFrame,
    max_rows: int = MAX_TRAINING_ROWS,
    params: BoostingParams = BoostingParams(),
) -> Forest:
    """Fit the model on at most ``max_rows`` documents that have a binary ``label`` (0 or 1) in ``labels``.

    Multiple labels for a document are averaged. Null labels and labels with no matching document are ignored. With no
    labels, the model predicts 0.5.
    """
    mean_labels_df = (
        labels.filter("label IS NOT NULL")
        .groupBy("doc_id")
        .agg(F.avg("label").alias("label"))
    )
    sample = bounded_sample(
        materialize(
            features_df.select("doc_id", "features").join(mean_labels_df, "doc_id")
        ),
        max_rows,
    )
    return fit_forest(
        _to_feature_matrix(sample["features"].combine_chunks()),
        sample["label"].to_numpy(),
        params,
    )


def score_quality(features_df: DataFrame, model: Forest) -> DataFrame:
    """Return ``doc_id`` and ``score``, the probability of label 1, per document. Duplicate rows get the same score."""

    def score(features: pa.Array) -> pa.Array:
        return pa.array(model.probabilities(_to_feature_matrix(features)))

    return features_df.select(
        "doc_id", F.arrow_udf(score, "DOUBLE")("features").alias("score")
    )

"""Document quality classifier: gradient-boosted trees trained on text statistics."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkrank.llm.common.arrays import flatten_lists, to_list_array
from linkrank.llm.common.frames import (
    bounded_sample,
    select_texts_with_id,
    join_narrow,
    limit_arrow_batch_size,
)
from linkrank.llm.text.boosting import BoostSettings, Forest, fit_forest
from linkrank.llm.text.statistics import statistics_matrix
from linkrank.operators.lineage import ScratchTables

DEFAULTS = BoostSettings()


def _compute_features(texts: pa.Array) -> pa.Array:
    matrix = statistics_matrix(texts)
    return to_list_array(matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1])


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    settings: BoostSettings = DEFAULTS,
    *,
    max_training_rows: int = 50_000,
) -> Forest:
    """Train a classifier on the documents whose ``quality`` in ``labels`` is 0 or 1.

    Executors compute features for at most ``max_training_rows`` documents, sampled by a hash of
    ``doc_id``, and only the features are collected to the driver. The model is independent of row
    order and partitioning. Null ids, other label values and labels with no matching document are
    ignored. Duplicate ids are deduplicated, keeping the lowest label. With no labels, all scores
    are 0.5.
    """
    limit_arrow_batch_size(docs.sparkSession)
    texts = select_texts_with_id(docs)
    valid_labels = (
        labels.filter("quality IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.min("quality").alias("label"))
        .join(texts.select("doc_id").distinct(), "doc_id")
    )
    features = F.arrow_udf(_compute_features, "array<float>")("text")
    with ScratchTables() as scratch:
        sampled_labels = scratch.keep(
            bounded_sample(scratch.keep(valid_labels), "doc_id", max_training_rows)
        )
        training_data = (
            join_narrow(texts, sampled_labels, "doc_id", "inner")
            .select("doc_id", "label", features.alias("statistics"))
            .groupBy("doc_id", "label")
            .agg(F.min("statistics").alias("statistics"))
            .toArrow()
            .sort_by("doc_id")
        )
    num_features = statistics_matrix(pa.array([""])).shape[1]
    matrix = flatten_lists(training_data["statistics"]).reshape(-1, num_features)
    return fit_forest(matrix, np.asarray(training_data["label"], float), settings)


def score_quality(docs: DataFrame, model: Forest, threshold: float = 0.5) -> DataFrame:
    """Add ``score`` (probability of quality 1) and ``predicted`` (1 if score >= threshold, else 0).

    The score depends only on the full ``text``, so identical texts get identical scores. A null
    text is treated as empty. All rows are preserved, with no shuffle. Existing columns with either
    name are overwritten.
    """

    def predict(texts: pa.Array) -> pa.Array:
        return pa.array(model.predict(statistics_matrix(texts)))

    limit_arrow_batch_size(docs.sparkSession)
    scored = docs.withColumn(
        "score", F.arrow_udf(predict, "double")(F.col("text").cast("string"))
    )
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))

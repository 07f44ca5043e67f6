"""Spam scoring for pages based on their link features."""

from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkrank.learning.features import VertexAttributes, build_vertex_features

NEIGHBOUR_LABEL_FEATURES = {
    "spam_sources": "log1p(count_if(forward > 0 AND src_is_spam))",
    "good_sources": "log1p(count_if(forward > 0 AND NOT src_is_spam))",
    "spam_targets": "log1p(count_if(backward > 0 AND src_is_spam))",
    "good_targets": "log1p(count_if(backward > 0 AND NOT src_is_spam))",
}


def predict_spam_scores(edges: DataFrame, labels: DataFrame) -> DataFrame:
    """Train on ``(id, is_spam)`` labels and return ``(id, spam_score)`` for every vertex.

    The model is a logistic regression, fitted with a few distributed Newton iterations. If either
    class is missing, training is skipped and all vertices get the same score.
    """
    features_df = build_vertex_features(
        edges, VertexAttributes(labels, NEIGHBOUR_LABEL_FEATURES)
    )
    train_df = features_df.filter("is_spam IS NOT NULL").selectExpr(
        "features", "double(is_spam) AS label"
    )
    spam_rate = train_df.agg(F.coalesce(F.avg("label"), F.lit(0.0))).first()[0]
    if spam_rate in (0, 1):
        return features_df.select("id", F.lit(spam_rate).alias("spam_score"))
    estimator = GeneralizedLinearRegression(
        family="binomial",
        regParam=1e-3,
        maxIter=8,
        tol=1e-2,
        predictionCol="spam_score",
    )
    return estimator.fit(train_df).transform(features_df).select("id", "spam_score")

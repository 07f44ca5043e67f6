"""Rank estimation for pages missing from the last ranking run."""

from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkrank.functions.totals import coalesce_zero
from linkrank.learning.features import VertexAttributes, build_vertex_features
from linkrank.operators.steps import initial_ranks


def estimate_ranks(edges: DataFrame, known_ranks: DataFrame) -> DataFrame:
    """Return ``(id, rank_estimate)`` for every vertex, given ``(id, rank)`` with positive ranks.

    A ridge regression predicts log rank from the link features and incoming rank contributions.
    Estimates are clipped to the range of the known ranks. If no vertex has a known rank, all
    vertices get 1/N.
    """
    labels = known_ranks.selectExpr("id", "log(rank) AS label")
    mean_log_rank = labels.agg(coalesce_zero(F.avg("label"))).first()[0]
    relative_rank = f"coalesce(exp(src_label - {mean_log_rank!r}D), 1)"
    inflow = f"log(0.25 + sum({relative_rank} * forward / greatest(src_out_degree, 1)))"
    features_df = build_vertex_features(
        edges, VertexAttributes(labels, {"known_inflow": inflow})
    )

    min_label, max_label = features_df.agg(F.min("label"), F.max("label")).first()
    if min_label is None:
        return initial_ranks(features_df.select("id")).withColumnRenamed(
            "rank", "rank_estimate"
        )
    if min_label == max_label:
        return features_df.select("id", F.exp(F.lit(min_label)).alias("rank_estimate"))
    model = LinearRegression(solver="normal", regParam=1e-4).fit(
        features_df.filter("label IS NOT NULL")
    )
    clipped = F.least(F.greatest("prediction", F.lit(min_label)), F.lit(max_label))
    return model.transform(features_df).select(
        "id", F.exp(clipped).alias("rank_estimate")
    )

"""K-means segmentation of item histories by purchasing behaviour."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockval.sources.scratch import materialize

MAX_ITERATIONS = 50
# Fitting stops once no centroid moves by more than this many standard deviations.
TOLERANCE = 0.02

_FEATURES = ["how_often", "how_much", "how_dearly"]


def segment_histories(
    priced_receipts: DataFrame, num_segments: int, seed: int
) -> DataFrame:
    """Return each history's ``line_count`` and ``segment``, numbered by ascending purchase frequency.

    Histories are clustered on the standardized logarithms of their receipt count, mean quantity
    and mean cost.
    """
    history_features = materialize(
        priced_receipts.groupBy("unit_id", "item_id").agg(
            F.expr("count(*) AS line_count"),
            F.expr("ln(count(*)) AS how_often"),
            F.expr("ln(avg(quantity)) AS how_much"),
            F.expr("ln(avg(cost)) AS how_dearly"),
        )
    )
    output_columns = ("unit_id", "item_id", "line_count")
    has_variance = " OR ".join(
        f"min({feature}) < max({feature})" for feature in _FEATURES
    )
    if not history_features.selectExpr(has_variance).first()[0]:
        return history_features.selectExpr(*output_columns, "0 AS segment")

    vectors = VectorAssembler(inputCols=_FEATURES, outputCol="unscaled").transform(
        history_features
    )
    scaler = StandardScaler(inputCol="unscaled", outputCol="features", withMean=True)
    scaled = scaler.fit(vectors).transform(vectors)
    model = KMeans(
        k=num_segments, seed=seed, maxIter=MAX_ITERATIONS, tol=TOLERANCE
    ).fit(scaled)

    centroids = [tuple(centroid) for centroid in model.clusterCenters()]
    segment_ids = F.lit([sorted(centroids).index(centroid) for centroid in centroids])
    return model.transform(scaled).select(
        *output_columns, F.get(segment_ids, "prediction").alias("segment")
    )

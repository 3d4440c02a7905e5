"""Customer segmentation with k-means on recency, frequency and spend (RFM)."""

from datetime import date

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starload.reports.customers import compute_rfm_metrics
from starload.session import create_literal_df
from starload.sources.extracts import Extracts
from starload.sources.folders import materialize, resolve_output_folder
from starload.sources.stored import publish

RFM_COLUMNS = ("recency_days", "invoice_count", "spend")

_MODEL_SCHEMA = (
    "segment int, centre array<double>, means array<double>, deviations array<double>"
)
_ATTEMPTS = 10


def _log_features() -> list[Column]:
    return [
        F.log1p(F.greatest(F.col(name).cast("double"), F.lit(0.0)))
        for name in RFM_COLUMNS
    ]


def _standardize_features(means: list[float], stddevs: list[float]) -> list[Column]:
    feature_stats = zip(_log_features(), means, stddevs, strict=True)
    return [
        (value - mean) / stddev if stddev else F.lit(0.0)
        for value, mean, stddev in feature_stats
    ]


def fit_segments(rfm_df: DataFrame, segments: int, seed: int = 0) -> DataFrame:
    """Fit k-means on standardized log RFM features.

    Returns one row per segment, numbered by ascending spend, with its centroid (`centre`) and the scaling parameters.
    """
    log_cols = _log_features()
    means, stddevs = rfm_df.agg(
        F.array(*map(F.avg, log_cols)), F.array(*map(F.stddev_pop, log_cols))
    ).first()
    point = F.array(*_standardize_features(means, stddevs)).alias("point")
    centroids = _fit_centroids(
        materialize(rfm_df.groupBy(point).agg(F.count("*").alias("customers"))),
        segments,
        seed,
    )
    by_spend = sorted(centroids, key=lambda centroid: centroid[::-1])
    scaling = {"means": means, "deviations": stddevs}
    rows = [
        {"segment": segment, "centre": centroid, **scaling}
        for segment, centroid in enumerate(by_spend)
    ]
    return create_literal_df(rfm_df.sparkSession, rows, _MODEL_SCHEMA)


def _fit_centroids(points: DataFrame, k: int, seed: int) -> list[list[float]]:
    """Fit centroids to distinct, weighted points, retrying a limited number of times if a cluster is empty."""
    sample = points.take(k + 1)
    if len(sample) <= k:
        return [row.point for row in sample]
    vectors = points.select(
        array_to_vector(F.col("point")).alias("features"), "customers"
    )
    for attempt in range(_ATTEMPTS):
        model = KMeans(
            k=k, weightCol="customers", maxIter=100, tol=0.005, seed=seed + attempt
        ).fit(vectors)
        if sum(size > 0 for size in model.summary.clusterSizes) == k:
            return [centroid.tolist() for centroid in model.clusterCenters()]
    raise RuntimeError(
        f"k-means left a segment empty in each of {_ATTEMPTS} runs; ask for fewer than {k}"
    )


def assign_segments(rfm_df: DataFrame, model: DataFrame) -> DataFrame:
    """Add the `segment` with the nearest centroid, including for customers not seen during training."""
    candidates = []
    for segment, centroid, means, stddevs in model.collect():
        coord_pairs = zip(_standardize_features(means, stddevs), centroid, strict=True)
        squared_distance = sum(
            (value - centroid_value) ** 2 for value, centroid_value in coord_pairs
        )
        candidates.append(
            F.struct(
                squared_distance.alias("distance"), F.lit(segment).alias("segment")
            )
        )
    nearest = (
        F.array_min(F.array(*candidates))["segment"]
        if candidates
        else F.lit(None).cast("int")
    )
    return rfm_df.withColumn("segment", nearest)


def customer_segments(
    spark: SparkSession,
    source_dir: str,
    target_dir: str | None = None,
    as_of: date = date(2025, 1, 1),
    segments: int = 5,
) -> DataFrame:
    """Fit and save an RFM segmentation model, then assign a segment to every customer with a purchase."""
    rfm_df = materialize(compute_rfm_metrics(Extracts(spark, source_dir), as_of))
    model = publish(
        fit_segments(rfm_df, segments),
        resolve_output_folder(spark, target_dir),
        "segment_model",
    )
    return assign_segments(rfm_df, model)

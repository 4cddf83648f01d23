"""Clustering subscribers by calling behaviour with k-means over per-subscriber features."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wicker.functions.dates import utc_hour
from wicker.operators.aggregates import approx_distinct, digits_length
from wicker.plans.calls import calls

FEATURES = ["log_calls", "outgoing_share", "avg_length", "contact_share", "night_share"]


def subscriber_features(call_table: DataFrame) -> DataFrame:
    """One row per subscriber: volume, direction mix, duration, breadth of contacts, night use."""
    hour = utc_hour(F.col("ts"))
    agg = call_table.groupBy("phone").agg(
        F.count(F.lit(1)).alias("calls"),
        F.avg((F.col("type") == "0").cast("double")).alias("outgoing_share"),
        F.avg(digits_length(F.col("length"))).alias("avg_length"),
        approx_distinct("dnum", 14).alias("contacts"),
        F.avg(((hour < 6) | (hour >= 22)).cast("double")).alias("night_share"),
    )
    return agg.select(
        "phone",
        "calls",
        F.log1p("calls").alias("log_calls"),
        F.coalesce("outgoing_share", F.lit(0.0)).alias("outgoing_share"),
        F.coalesce("avg_length", F.lit(0.0)).alias("avg_length"),
        (F.col("contacts") / F.col("calls")).alias("contact_share"),
        F.coalesce("night_share", F.lit(0.0)).alias("night_share"),
    )


def cluster_subscribers(features: DataFrame, k: int = 4, seed: int = 7) -> DataFrame:
    """Standardise the features and assign each subscriber a k-means cluster."""
    pipeline = Pipeline(
        stages=[
            VectorAssembler(inputCols=FEATURES, outputCol="raw"),
            StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True),
            KMeans(k=k, seed=seed, featuresCol="features", predictionCol="cluster"),
        ]
    )
    model = pipeline.fit(features)
    return model.transform(features).select("phone", F.col("cluster").cast("int"), *["calls"] + FEATURES)


def subscriber_clustering_query(spark: SparkSession, data_dir: str, k: int = 4) -> DataFrame:
    """Each subscriber with its behaviour cluster and the features it was clustered on."""
    return cluster_subscribers(subscriber_features(calls(spark, data_dir)).persist(), k)

"""K-means customer segmentation by order volume, recency and delivery rate."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.analytics.trends import latest_order_time
from orderloom.functions import days_between
from orderloom.operators.ordering import top_per_group, top_rows
from orderloom.operators.skew import lookup
from orderloom.workspace import materialize

_PROFILE = ["volume", "days_idle", "delivered_share"]


def segment_customers(orders: DataFrame, num_segments: int = 5) -> DataFrame:
    """Return each customer's profile and `segment`, numbered from 1 by descending order volume.

    Customers with identical profiles are clustered as one weighted point, so they share a segment.
    """
    by_customer = orders.dropna(subset="customer_id").groupBy("customer_id")
    totals = by_customer.agg(
        F.count("*").alias("volume"),
        F.max("order_date").alias("latest"),
        F.count("shipped_date").alias("shipped"),
    )
    customers = materialize(
        totals.select(
            "customer_id",
            "volume",
            days_between("latest", latest_order_time(orders)).alias("days_idle"),
            (F.col("shipped") / F.col("volume")).alias("delivered_share"),
        )
    )
    profiles = materialize(_standardised_profiles(customers))
    if profiles.count() > num_segments:
        labelled = _cluster(profiles, num_segments)
    else:
        ranked = top_rows(
            profiles.select(*_PROFILE), [F.desc("volume"), *_PROFILE], num_segments
        )
        labelled = ranked.withColumnRenamed("position", "segment")
    return lookup(customers, labelled, _PROFILE)


def _cluster(profiles: DataFrame, num_segments: int) -> DataFrame:
    kmeans = KMeans(
        k=num_segments,
        weightCol="customers",
        predictionCol="cluster",
        maxIter=15,
        tol=0.02,
        seed=0,
    )
    model = kmeans.fit(profiles)
    clustered = model.transform(profiles)
    centroids = model.clusterCenters()
    nonempty = [
        cluster for cluster, size in enumerate(model.summary.clusterSizes) if size
    ]
    by_volume = F.lit(sorted(nonempty, key=lambda cluster: -centroids[cluster][0]))
    labelled = clustered.select(
        *_PROFILE,
        F.array_position(by_volume, F.col("cluster")).cast("int").alias("segment")
    )
    return (
        labelled
        if len(nonempty) == num_segments
        else _fill_empty_segments(labelled, len(nonempty), num_segments)
    )


def _standardised_profiles(customers: DataFrame) -> DataFrame:
    """Return distinct profiles with a `customers` count and `features` scaled to zero mean and unit variance."""
    features = [F.log1p("volume"), F.log1p("days_idle"), F.col("delivered_share")]
    stats = customers.agg(
        *(F.struct(F.avg(feature), F.stddev_pop(feature)) for feature in features)
    ).first()
    scaled = (
        (feature - mean) / stddev if stddev else F.lit(0.0)
        for feature, (mean, stddev) in zip(features, stats)
    )
    profiles = customers.groupBy(*_PROFILE).agg(F.count("*").alias("customers"))
    return profiles.withColumn("features", array_to_vector(F.array(*scaled)))


def _fill_empty_segments(labelled: DataFrame, num_nonempty: int, k: int) -> DataFrame:
    """Fill each segment that k-means left empty by reassigning a profile from a segment that has several."""
    candidates = (
        top_per_group(labelled, ["segment"], _PROFILE, k)
        .where(F.col("position") > 1)
        .select(*_PROFILE)
    )
    reassigned = top_rows(candidates, _PROFILE, k - num_nonempty)
    relabelled = labelled.join(F.broadcast(reassigned), _PROFILE, "left")
    return relabelled.select(
        *_PROFILE,
        F.coalesce(F.col("position") + num_nonempty, "segment").alias("segment")
    )

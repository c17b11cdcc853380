"""Cluster subscriptions into peer groups by their distribution of spend across services.

Usage profiles are sparse, so the computation scales with the services each subscription uses
rather than the total number of services.
"""

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    from_json,
    greatest,
    inline_outer,
    lit,
    shiftright,
    sort_array,
    sqrt,
    to_json,
    transform,
    when,
    zeroifnull,
)

from costlake.analytics.charges import charges
from costlake.functions.money import share, total
from costlake.operators.skew import (
    SLICE,
    prepare_for_skew_join,
    with_exclusive_running_sum,
)
from costlake.schema import struct
from costlake.storage import materialize, release

_PROFILE_KEY = ("subscription_id", "currency")
_MAX_FIT_ATTEMPTS = 10


def cluster_subscriptions(lines: DataFrame, num_clusters: int = 5) -> DataFrame:
    """Assign each subscription and currency to one of ``num_clusters`` clusters by usage profile.

    A profile is each service's share of the positive usage cost. ``center_distance`` is the
    Euclidean distance to the cluster centroid, so a large value indicates an outlier. Fewer
    clusters are returned only if there are fewer distinct profiles.
    """
    profiles, num_features = _build_usage_profiles(lines)
    weighted_profiles = profiles.groupBy("profile").agg(count("*").alias("weight"))
    num_clusters = min(num_clusters, weighted_profiles.count())
    if num_clusters < 2:
        assignments = profiles.withColumn("cluster_id", lit(0))
    else:
        features = _sparse_vector(col("profile"), num_features)
        model = _fit_kmeans(
            weighted_profiles.withColumn("features", features), num_clusters
        )
        assignments = model.transform(profiles.withColumn("features", features)).drop(
            "features"
        )
    return _with_center_distance(materialize(assignments, "peer-groups"))


def _build_usage_profiles(lines: DataFrame) -> tuple[DataFrame, int]:
    """Return a profile per subscription and currency, and the number of distinct services.

    Each ``profile`` is a sorted array of (service index, cost share) structs.
    """
    usage = materialize(
        charges(
            lines.filter("subscription_id IS NOT NULL"), "service_name", "charge_type"
        )
        .filter("charge_type = 'Usage' AND cost > 0")
        .filter("currency IS NOT NULL AND service_name IS NOT NULL")
        .groupBy(*_PROFILE_KEY, "service_name")
        .agg(total("cost").alias("cost")),
        "service-mix",
    )
    services = usage.select(
        "service_name", shiftright(F.hash("service_name"), 22).alias(SLICE)
    )
    services = services.distinct()
    service_indices = with_exclusive_running_sum(
        services, [], "service_name", lit(1)
    ).select("service_name", col("total_before").cast("int").alias("service"))

    def to_profile_entry(service_cost: Column) -> Column:
        # Round to 12 decimals so mathematically equal profiles also compare equal as doubles.
        cost_share = F.round(share(service_cost["cost"], col("total_cost")), 12)
        return F.struct(
            service_cost["service"].alias("service"), cost_share.alias("share")
        )

    profile = F.filter(
        transform("costs", to_profile_entry), lambda entry: entry["share"] > 0
    )
    profiles = materialize(
        usage.join(prepare_for_skew_join(service_indices), "service_name")
        .groupBy(*_PROFILE_KEY)
        .agg(
            total("cost").cast("double").alias("total_cost"),
            sort_array(collect_list(F.struct("service", "cost"))).alias("costs"),
        )
        .select(*_PROFILE_KEY, "total_cost", profile.alias("profile")),
        "profiles",
    )
    num_services = services.count()
    release(usage)
    return profiles, num_services


def _sparse_vector(profile: Column, size: int) -> Column:
    """Build a sparse vector via JSON, since Spark has no SQL function that constructs one."""
    fields = {
        "type": 0,
        "size": size,
        "indices": profile["service"],
        "values": profile["share"],
    }
    vector = F.struct(*(lit(value).alias(name) for name, value in fields.items()))
    return from_json(to_json(F.struct(vector.alias("v"))), struct(v=VectorUDT()))["v"]


def _fit_kmeans(points: DataFrame, num_clusters: int) -> KMeansModel:
    """Fit weighted k-means, retrying with a new seed if initialization leaves a cluster empty."""
    kmeans = KMeans(
        k=num_clusters, weightCol="weight", predictionCol="cluster_id", maxIter=200
    )
    for attempt in range(1, _MAX_FIT_ATTEMPTS + 1):
        model = kmeans.setSeed(attempt).setInitSteps(1 + attempt).fit(points)
        if all(model.summary.clusterSizes):
            return model
    raise RuntimeError(
        f"k-means left one of {num_clusters} clusters empty from every start"
    )


def _with_center_distance(assignments: DataFrame) -> DataFrame:
    """Add each profile's Euclidean distance to its cluster centroid.

    Differences are computed only for services in the profile. The centroid's remaining services
    contribute a single sum of squares.
    """
    shares = assignments.select("*", inline_outer("profile")).drop("profile")
    cluster_sizes = prepare_for_skew_join(assignments.groupBy("cluster_id").count())
    centroids = materialize(
        shares.filter("service IS NOT NULL")
        .groupBy("cluster_id", "service")
        .agg(F.sum("share").alias("summed"))
        .join(cluster_sizes, "cluster_id")
        .select("cluster_id", "service", (col("summed") / col("count")).alias("mean")),
        "centers",
    )
    mean = col("mean")
    centroid_stats = centroids.groupBy("cluster_id").agg(
        F.sum(mean**2).alias("all_squares"), count("*").alias("all_services")
    )
    has_unused_services = col("services") < col("all_services")
    unused_sum_squares = when(has_unused_services, col("all_squares") - col("squares"))
    distance = sqrt(zeroifnull("gaps") + greatest(unused_sum_squares, lit(0.0)))
    return (
        shares.join(centroids, ["cluster_id", "service"], "left")
        .groupBy(*_PROFILE_KEY, "total_cost", "cluster_id")
        .agg(
            F.sum((col("share") - mean) ** 2).alias("gaps"),
            zeroifnull(F.sum(mean**2)).alias("squares"),
            count(mean).alias("services"),
        )
        .join(prepare_for_skew_join(centroid_stats), "cluster_id", "left")
        .select(
            *_PROFILE_KEY, "total_cost", "cluster_id", distance.alias("center_distance")
        )
    )

"""Clustering of sorting centers by workload profile."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, avg, count, expr, lit

from depotflow.schemas import QUANTITY_COLUMNS
from depotflow.session import materialize_with_metric
from depotflow.sources.tables import Table

# One share column per quantity, in the same order as `QUANTITY_COLUMNS`.
SHARE_COLUMNS = (
    "export_share",
    "arrived_share",
    "sort_share",
    "third_party_share",
    "received_share",
)

CLUSTERS_SCHEMA = "cluster_id int, n_centers bigint, " + ", ".join(
    f"{name} double" for name in SHARE_COLUMNS
)


def compute_workload_shares(reports: DataFrame) -> DataFrame:
    """Compute each quantity's share of a center's total workload, using only positive values."""
    share_exprs = [
        f"{name} / total as {share}"
        for name, share in zip(QUANTITY_COLUMNS, SHARE_COLUMNS, strict=True)
    ]
    return (
        reports.groupBy("wh_id")
        .agg(
            *(expr(f"sum(greatest({name}, 0)) as {name}") for name in QUANTITY_COLUMNS)
        )
        .selectExpr("*", f"{' + '.join(QUANTITY_COLUMNS)} as total")
        .filter("total > 0")
        .selectExpr("wh_id", *share_exprs)
    )


def cluster_centers(
    reports: DataFrame, clusters_table: Table, n_clusters: int = 4, n_init: int = 3
) -> DataFrame:
    """Assign each center a k-means `cluster_id` and save each cluster's size and mean shares.

    A single initialization can merge two distinct profiles, so the best of `n_init` fits is used.
    """
    shares, n_centers = materialize_with_metric(
        compute_workload_shares(reports), count("*")
    )
    if n_centers:
        features = shares.withColumn("features", array_to_vector(array(*SHARE_COLUMNS)))
        # The default solver fails if all centers have the same shares.
        kmeans = KMeans(k=n_clusters, solver="row", predictionCol="cluster_id")
        models = (kmeans.fit(features, {kmeans.seed: seed}) for seed in range(n_init))
        best_model = min(models, key=lambda model: model.summary.trainingCost)
        assignments = best_model.transform(features).drop("features")
    else:
        assignments = shares.withColumn("cluster_id", lit(0))
    mean_shares = [avg(share).alias(share) for share in SHARE_COLUMNS]
    clusters_table.replace(
        assignments.groupBy("cluster_id").agg(
            count("*").alias("n_centers"), *mean_shares
        )
    )
    return assignments

"""Cluster banks into peer groups based on the forms they report."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    collect_set,
    lit,
    map_from_entries,
    sort_array,
    struct,
    transform,
    zeroifnull,
)

from boxtally.operators.mapping import BoxMapping
from boxtally.scaling import checkpoint_to_shared_folder


def build_bank_profiles(
    banks: DataFrame, positions: DataFrame, mapping: BoxMapping
) -> DataFrame:
    """Return each registered bank's ``matched_rows`` and ``profile``, its row share per form."""
    form_codes = mapping.rows.agg(sort_array(collect_set("table_code"))).scalar()
    form_shares = transform(
        "forms", lambda form: zeroifnull(col("by_form")[form]) / col("matched_rows")
    )
    return (
        mapping.tag(positions, "table_code")
        .groupBy("bank", "table_code")
        .count()
        .groupBy("bank")
        .agg(
            F.sum("count").alias("matched_rows"),
            map_from_entries(collect_list(struct("table_code", "count"))).alias(
                "by_form"
            ),
        )
        .join(banks, "bank", "left_semi")
        .withColumn("forms", form_codes)
        .select("bank", "matched_rows", form_shares.alias("profile"))
    )


def cluster_banks(
    profiles: DataFrame, num_clusters: int = 8, num_runs: int = 2
) -> DataFrame:
    """Assign a ``peer_group`` to each row of ``build_bank_profiles`` using k-means.

    K-means can converge to a poor local optimum, so the lowest-cost model of ``num_runs`` is used.
    """
    features_df = checkpoint_to_shared_folder(
        profiles.withColumn("profile", array_to_vector("profile"))
    )
    if features_df.isEmpty():
        return features_df.select("bank", "matched_rows", lit(0).alias("peer_group"))
    kmeans = KMeans(
        featuresCol="profile", predictionCol="peer_group", k=num_clusters, tol=1e-2
    )
    models = [kmeans.fit(features_df, {kmeans.seed: seed}) for seed in range(num_runs)]
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return best_model.transform(features_df).drop("profile")

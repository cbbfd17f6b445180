"""Customer segmentation by recency, frequency and monetary value (RFM)."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, lit, stddev_pop, unix_date

from reelhouse.analytics.sales import valid_purchases
from reelhouse.functions.amounts import money_sum
from reelhouse.learning.fitting import log_count
from reelhouse.storage.scratch import spill_and_measure

_RFM_COLUMNS = ("recency_days", "paid_orders", "total_spent")


def customer_segments(
    orders: DataFrame, num_segments: int = 5, seed: int = 7
) -> DataFrame:
    """Cluster paying customers with k-means on log-transformed, standardised RFM features.

    Recency is relative to the latest purchase in the data. Segments are numbered by ascending spend.
    """
    customers, stats = spill_and_measure(
        valid_purchases(orders)
        .groupBy("customer_id")
        .agg(
            unix_date(F.max("order_time").cast("date")).alias("last_day"),
            count("*").alias("paid_orders"),
            money_sum("total_price").alias("total_spent"),
        ),
        last_day=F.max("last_day"),
    )
    recency = lit(stats["last_day"]).cast("int") - col("last_day")
    customers = customers.withColumn("recency_days", recency).select(
        "customer_id", *_RFM_COLUMNS
    )
    log_features = [log_count(col(name)) for name in _RFM_COLUMNS]
    stddevs = customers.agg(*map(stddev_pop, log_features)).first()
    if not any(stddevs):
        return customers.withColumn("segment", lit(0))
    # Distances are translation-invariant, so the features need scaling but not centring.
    scaled_features = array(
        *(feature / (stddev or 1.0) for feature, stddev in zip(log_features, stddevs))
    )
    dataset = customers.withColumn("features", array_to_vector(scaled_features))
    model = KMeans(k=num_segments, seed=seed, tol=0.01).fit(dataset)
    centroids = [tuple(reversed(centroid)) for centroid in model.clusterCenters()]
    rank_by_spend = lit([sorted(centroids).index(centroid) for centroid in centroids])
    segment = rank_by_spend[col("prediction")]
    return model.transform(dataset).select(*customers.columns, segment.alias("segment"))

"""Segment accounts by their billed product mix using k-means clustering."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerfold.operators.lines import filter_revenue_lines
from ledgerfold.operators.validation import HAS_REGIONAL_NAME, REGIONAL_NAME_LENGTH
from ledgerfold.plans.ledger import LedgerPlan
from ledgerfold.runtime import checkpoint

#: Maps all regional variants of a revenue code to the same product.
_PRODUCT_SQL = f"""
    CASE WHEN {HAS_REGIONAL_NAME} THEN left(revenue_code_name, {REGIONAL_NAME_LENGTH - 2})
         ELSE revenue_code_name END"""


def segment_accounts(
    plan: LedgerPlan, num_segments: int = 5, seed: int = 1
) -> DataFrame:
    """Return each charged account's ``segment`` and squared ``distance`` to its centroid."""
    mixes = checkpoint(_compute_product_mixes(plan))
    if mixes.isEmpty():
        return mixes.selectExpr(
            "account_num", "charge_mny", "0 AS segment", "0D AS distance"
        )
    kmeans = KMeans(
        k=num_segments,
        seed=seed,
        maxIter=100,
        featuresCol="mix",
        predictionCol="segment",
    )
    clustered = kmeans.fit(mixes).transform(mixes)
    centroids = dict(
        clustered.groupBy("segment").agg(Summarizer.mean(F.col("mix"))).collect()
    )
    centroid_map = F.map_from_arrays(
        F.lit(list(centroids)),
        F.array(*(F.lit(centroid.toArray()) for centroid in centroids.values())),
    )
    diffs = F.zip_with(
        vector_to_array("mix"), centroid_map[F.col("segment")], lambda a, b: a - b
    )
    distance = F.aggregate(diffs, F.lit(0.0), lambda acc, diff: acc + diff * diff)
    return clustered.select(
        "account_num", "charge_mny", "segment", distance.alias("distance")
    )


def _compute_product_mixes(plan: LedgerPlan) -> DataFrame:
    """Return each account's total charges and a vector of each product's share of that total."""
    catalogue = plan.tables["revenuecode"].selectExpr(
        f"sort_array(collect_set({_PRODUCT_SQL}))"
    )
    position = F.array_position(catalogue.scalar(), F.expr(_PRODUCT_SQL)).cast("int")
    products = plan.lookups.revenue_codes.select(
        "revenue_code_id", position.alias("product")
    )
    shares = F.expr(
        "transform(sequence(1, products), p -> nvl(by_product[p], 0) / charge_mny)"
    )
    return (
        filter_revenue_lines(plan.tables["billdetails"])
        .filter("sum_attr_1_value > 0")
        .join(products, "revenue_code_id")
        .groupBy("account_num", "product")
        .agg(F.expr("sum(amount_mny) AS money"))
        .groupBy("account_num")
        .agg(
            F.expr("sum(money) AS charge_mny"),
            F.expr(
                "map_from_entries(collect_list(struct(product, money))) AS by_product"
            ),
        )
        .withColumn("products", F.size(catalogue.scalar()))
        .select("account_num", "charge_mny", array_to_vector(shares).alias("mix"))
    )

"""Approximate aggregations using fixed-size sketches, for reports with too many groups to compute exactly."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelcast.columns import APPROVED_AT, DELIVERED_AT, PURCHASED_AT
from parcelcast.functions.numeric import zero_if_null
from parcelcast.functions.times import days_between
from parcelcast.scratch import materialize

# A HyperLogLog sketch with 2^14 registers estimates distinct counts with a standard error of 0.8%.
_SKETCH_BITS = 14
_DISTINCT_COUNT_COLUMNS = {
    "buyer_count": "customer_unique_id",
    "seller_count": "seller_id",
    "product_count": "product_id",
    "city_count": "customer_city",
}

ROUTE_PERCENTILES = (50, 90, 95)
# The percentile rank error is at most a route's order count divided by this value.
_PERCENTILE_ACCURACY = 500


def monthly_distinct_counts(master: DataFrame) -> DataFrame:
    """Estimate distinct counts per purchase month, plus an 'all' row that merges the monthly sketches."""

    def build_sketch(column: str) -> Column:
        # Hash the values first, because the sketch ignores empty strings.
        return F.hll_sketch_agg(
            F.when(F.col(column).isNotNull(), F.xxhash64(column)), _SKETCH_BITS
        )

    month = F.substring(F.col(PURCHASED_AT).cast("date").cast("string"), 1, 7)
    sketches = [
        build_sketch(column).alias(name)
        for name, column in _DISTINCT_COUNT_COLUMNS.items()
    ]
    monthly_df = materialize(
        master.groupBy(month.alias("period")).agg(
            F.count("*").alias("order_count"), *sketches
        )
    )
    overall_df = monthly_df.agg(
        F.lit("all").alias("period"),
        zero_if_null(F.sum("order_count")).alias("order_count"),
        *(F.hll_union_agg(name).alias(name) for name in _DISTINCT_COUNT_COLUMNS),
    )
    combined_df = monthly_df.dropna(subset="period").unionByName(overall_df)
    return combined_df.withColumns(
        {name: F.hll_sketch_estimate(name) for name in _DISTINCT_COUNT_COLUMNS}
    )


def route_delivery_times(master: DataFrame) -> DataFrame:
    """Compute approximate percentiles of days from approval to delivery by customer state and seller state."""
    route_keys = ["customer_state", "seller_state"]
    probabilities = [percentile / 100 for percentile in ROUTE_PERCENTILES]
    estimates = F.percentile_approx(
        days_between(APPROVED_AT, DELIVERED_AT), probabilities, _PERCENTILE_ACCURACY
    )
    return (
        master.dropna(subset=[*route_keys, APPROVED_AT])
        .groupBy(*route_keys)
        .agg(
            F.count("*").alias("order_count"),
            *(
                estimates[i].alias(f"p{percentile}_days")
                for i, percentile in enumerate(ROUTE_PERCENTILES)
            ),
        )
    )

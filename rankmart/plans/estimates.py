"""Cheap estimates for very large fact tables: distinct counts and quantiles.

Distinct counts use HyperLogLog++ sketches and quantiles the Greenwald-Khanna
summaries behind ``percentile_approx``; both merge partial results from every
task, so the cost is one scan and a shuffle of small sketches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rankmart.functions.scoring import quarter_label
from rankmart.plans.reports import POINTS_END, POINTS_START, in_range
from rankmart.sources import tables

# Relative standard errors chosen well inside the stated bounds (5% per list,
# 2% per quarter): the bound sits at about five standard errors.
LIST_RSD = 0.01
QUARTER_RSD = 0.004
# Rank error of percentile_approx is at most n / accuracy, far below 1% of n.
QUANTILE_ACCURACY = 10_000


def list_distinct_estimate(placements: DataFrame, rsd: float = LIST_RSD) -> DataFrame:
    return placements.groupBy("list_id").agg(
        F.approx_count_distinct("book_sk", rsd).cast("double").alias("approx_unique_books"))


def quarter_distinct_estimate(placements: DataFrame, start: str = POINTS_START,
                              end: str = POINTS_END, rsd: float = QUARTER_RSD) -> DataFrame:
    rows = placements.where(in_range(start, end))
    return (rows.groupBy(F.year("published_date").cast("int").alias("published_year"),
                         quarter_label(F.quarter("published_date")).alias("published_quarter"))
            .agg(F.approx_count_distinct("book_sk", rsd).cast("double").alias("approx_books")))


def weeks_quantiles(placements: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    q = F.percentile_approx("weeks_on_list", [0.5, 0.9], accuracy)
    return (placements.where(F.col("weeks_on_list").isNotNull()).groupBy("list_id")
            .agg(q.alias("_q"))
            .select("list_id", F.col("_q")[0].cast("int").alias("p50"),
                    F.col("_q")[1].cast("int").alias("p90")))


# Entry points.

def approx_list_distinct_books(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct books per list over all stored weeks."""
    return list_distinct_estimate(tables.placements(spark, tables_dir))


def approx_quarter_distinct_books(spark: SparkSession, tables_dir: str, start: str = POINTS_START,
                                  end: str = POINTS_END) -> DataFrame:
    """Estimated distinct books charting per calendar quarter."""
    return quarter_distinct_estimate(tables.placements(spark, tables_dir), start, end)


def approx_weeks_on_list_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of reported weeks on list, per list."""
    return weeks_quantiles(tables.placements(spark, tables_dir))

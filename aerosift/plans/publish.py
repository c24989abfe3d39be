"""Publish the dashboards' cards as tables, all from one state of the stored mart."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from aerosift.operators import dashboard
from aerosift.sources.tables import finished_versions

# The cards of each dashboard.
DASHBOARDS = {
    "overview": (dashboard.average_aqi, dashboard.active_sensor_count, dashboard.total_measurements,
                 dashboard.aqi_category_distribution, dashboard.sensor_map_points),
    "sensors": (dashboard.channel_divergence, dashboard.humidity_aqi_correlation, dashboard.exceedances_by_city),
    "cities": (dashboard.highest_aqi_cities, dashboard.lowest_aqi_cities, dashboard.aqi_trend),
}


def publish_cards(spark: SparkSession, mart: DataFrame, path: str) -> DataFrame:
    """Write one table for each card under a new version of ``path``, and return their row counts.

    The list of cards is written last, and readers take the newest version that has
    one.  So they see all cards of one refresh or all of the one before.
    """
    version = max(finished_versions(spark, path, "cards"), default=0) + 1
    rows = []
    for name, cards in DASHBOARDS.items():
        for card in cards:
            seen = Observation()
            card(mart).observe(seen, F.count(F.lit(1)).alias("n")).write.mode("overwrite").parquet(
                f"{path}/version={version}/{card.__name__}")
            rows.append((name, card.__name__, int(seen.get.get("n", 0))))
    spark.createDataFrame(rows, "dashboard string, card string, row_count bigint").coalesce(1) \
        .write.mode("overwrite").parquet(f"{path}/version={version}/cards")
    return read_card(spark, path, "cards")


def read_card(spark: SparkSession, path: str, card: str) -> DataFrame:
    """The newest published table of a card, or the list of all with ``cards``."""
    return spark.read.parquet(f"{path}/version={max(finished_versions(spark, path, 'cards'))}/{card}")

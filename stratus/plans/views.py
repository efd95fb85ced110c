"""Named SQL views over the stored tables, for SQL users and dashboards.

The views are kept as SQL text, so each use reads the tables as they are at that moment.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratus.plans.store import WeatherStore
from stratus.schemas import STORED_TABLES
from stratus.sources.tables import table_path

EXTREMES_VIEW = "temperature_min_max_data"
LATEST_VIEW = "latest_city_weather"

EXTREMES = "SELECT round(max(temp_max), 2) AS max_temp, round(min(temp_min), 2) AS min_temp FROM {weather_records}"
# The newest record is chosen first; one without a wind row then leaves its city out.
LATEST = """
SELECT city_id, city_name, wind_speed, newest.temperature, newest.humidity, main, newest.recorded_at
FROM (SELECT city_id, newest, newest.record_id, newest.condition_id
      FROM (SELECT city_id, max(struct(recorded_at, record_id, temperature, humidity, condition_id)) AS newest
            FROM {weather_records} WHERE city_id IS NOT NULL GROUP BY city_id))
JOIN {cities} USING (city_id)
JOIN {wind_data} USING (record_id)
JOIN {weather_conditions} USING (condition_id)
"""


def register_analysis_views(spark: SparkSession, relations: dict[str, str]) -> DataFrame:
    """Create or replace the temperature-extremes and latest-weather views.

    ``relations`` names each stored table as SQL does.  Returns the registered view
    names as the session catalog lists them.  Column: view_name.
    """
    for view, query in ((EXTREMES_VIEW, EXTREMES), (LATEST_VIEW, LATEST)):
        spark.sql(f"CREATE OR REPLACE TEMPORARY VIEW {view} AS {query.format(**relations)}")
    return (
        spark.sql("SHOW VIEWS")
        .where(F.col("isTemporary") & F.col("viewName").isin(EXTREMES_VIEW, LATEST_VIEW))
        .select(F.col("viewName").alias("view_name"))
    )


def files_as_relations(folder: str) -> dict[str, str]:
    """The stored tables of a folder, for :func:`register_analysis_views`."""
    return {name: f"parquet.`{table_path(folder, name)}`" for name in STORED_TABLES}


def publish(store: WeatherStore) -> None:
    """Point the views at what ``store`` has committed so far."""
    for name in STORED_TABLES:
        store.table(name).createOrReplaceTempView(f"stored_{name}")
    register_analysis_views(store.spark, {name: f"stored_{name}" for name in STORED_TABLES})

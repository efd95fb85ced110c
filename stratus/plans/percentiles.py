"""Temperature percentiles of any period from small monthly summaries.

A summary is a quantile sketch; its size is bounded however many records a month has, and
summaries of any months merge without reading records again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Size of a sketch; ranks are off by about 0.7% with 99% confidence.
SKETCH_SIZE = 400
SHARES = {"p10": 0.1, "p50": 0.5, "p90": 0.9}


def monthly_summaries(records: DataFrame, cities: DataFrame) -> DataFrame:
    """Temperatures per country and UTC month.  Columns: country, month, record_count, sketch."""
    usable = records.where("temperature is not null and recorded_at is not null").select("city_id", "recorded_at", "temperature")
    return (
        usable.join(cities.select("city_id", "country"), "city_id")
        .groupBy("country", F.trunc(F.to_date("recorded_at"), "month").alias("month"))
        .agg(F.count("*").alias("record_count"), F.kll_sketch_agg_double("temperature", SKETCH_SIZE).alias("sketch"))
    )


def yearly_percentiles(summaries: DataFrame) -> DataFrame:
    """Merged summaries per country and year.  Columns: country, year, record_count, p10, p50, p90."""
    years = summaries.groupBy("country", F.year("month").alias("year")).agg(
        F.sum("record_count").alias("record_count"), F.kll_merge_agg_double("sketch", SKETCH_SIZE).alias("sketch")
    )
    return years.select("country", "year", "record_count", *[
        F.kll_sketch_get_quantile_double("sketch", F.lit(share)).alias(name) for name, share in SHARES.items()
    ])

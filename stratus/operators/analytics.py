"""Analyses over the four stored tables.

Every keyed join is inner, so rows with NULL or unmatched keys drop out, as do
dimension rows without facts.  Strings group and sort bytewise; NULL is a group
of its own.  Rounding is half-up.

Plans follow one rule: shrink the fact table before it meets a dimension.  Facts
are aggregated by their foreign keys first (a partial, map-side aggregate, so a
city holding a third of all rows collapses to one row per task before the
shuffle), and only the small per-key result is joined with cities or conditions.
"Top per group" is an aggregate over a struct, never a window over raw facts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Precision of the distinct-count sketch: 2^14 buckets, relative standard error
# about 0.8%; small sets are held exactly.
HLL_LG_CONFIG_K = 14


def _per_city_condition(records: DataFrame) -> DataFrame:
    """Record counts per (city_id, condition_id), NULL keys included."""
    return records.groupBy("city_id", "condition_id").agg(F.count(F.lit(1)).alias("n"))


def monitored_cities(records: DataFrame, cities: DataFrame) -> DataFrame:
    """How many distinct observed city ids carry each city name.

    Columns: city_name, city_count.
    """
    observed = records.select("city_id").where(F.col("city_id").isNotNull()).distinct()
    return (
        observed.join(cities.select("city_id", "city_name"), "city_id")
        .groupBy("city_name")
        .agg(F.count_distinct("city_id").alias("city_count"))
    )


def approx_monitored_cities(records: DataFrame, cities: DataFrame) -> DataFrame:
    """:func:`monitored_cities` with a mergeable HLL sketch instead of an exact distinct.

    Columns: city_name, city_count.
    """
    joined = records.select("city_id").where(F.col("city_id").isNotNull()).join(
        cities.select("city_id", "city_name"), "city_id"
    )
    return joined.groupBy("city_name").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("city_id", HLL_LG_CONFIG_K)).alias("city_count")
    )


def temperature_extremes(records: DataFrame) -> DataFrame:
    """Highest ``temp_max`` and lowest ``temp_min``, to two places; one row.

    Columns: max_temp, min_temp.
    """
    return records.agg(
        F.round(F.max("temp_max"), 2).alias("max_temp"),
        F.round(F.min("temp_min"), 2).alias("min_temp"),
    )


def condition_summary(records: DataFrame, conditions: DataFrame) -> DataFrame:
    """Per main condition: count, whole-number share of all records, and five means.

    The share's denominator is every record, before the join.  Columns: main,
    condition_count, percentage, avg_temperature, avg_feel_like, avg_pressure,
    avg_humidity, avg_availability.  Sorted by main, NULL first.
    """
    measures = {
        "avg_temperature": "temperature",
        "avg_feel_like": "feels_like",
        "avg_pressure": "pressure",
        "avg_humidity": "humidity",
        "avg_availability": "visibility",
    }
    sums = []
    for out, src in measures.items():
        value = F.col(src).cast("double")
        sums += [F.sum(value).alias(f"{out}_s"), F.count(value).alias(f"{out}_c")]
    per_id = records.groupBy("condition_id").agg(F.count(F.lit(1)).alias("n"), *sums)
    total = per_id.agg(F.sum("n")).scalar()

    joined = per_id.join(conditions.select("condition_id", "main"), "condition_id")
    merged = [F.sum("n").alias("condition_count")]
    for out in measures:
        merged.append(F.try_divide(F.sum(f"{out}_s"), F.sum(f"{out}_c")).alias(out))
    by_main = joined.groupBy("main").agg(*merged)
    return by_main.select(
        "main",
        "condition_count",
        F.round(F.col("condition_count") * 100 / total).cast("bigint").alias("percentage"),
        *measures.keys(),
    ).orderBy(F.asc_nulls_first("main"))


def most_common_condition(
    records: DataFrame, cities: DataFrame, conditions: DataFrame
) -> DataFrame:
    """The most frequent main condition per country, ties to the smallest main (NULL first).

    Columns: country, most_common_condition, condition_count.  Sorted by country, NULL first.
    """
    pairs = (
        _per_city_condition(records)
        .join(cities.select("city_id", "country"), "city_id")
        .join(conditions.select("condition_id", "main"), "condition_id")
        .groupBy("country", "main")
        .agg(F.sum("n").alias("n"))
    )
    # Smallest (-count, main) is the highest count, then the smallest main; a struct
    # orders a NULL field first.
    best = pairs.groupBy("country").agg(
        F.min(F.struct((-F.col("n")).alias("neg_n"), F.col("main"))).alias("best")
    )
    return best.select(
        "country",
        F.col("best.main").alias("most_common_condition"),
        (-F.col("best.neg_n")).alias("condition_count"),
    ).orderBy(F.asc_nulls_first("country"))


def temperature_humidity_correlation(records: DataFrame) -> DataFrame:
    """Pearson's r of temperature and humidity over rows where both are non-null.

    NULL, not NaN, when fewer than two pairs remain or a column is constant.  The
    co-moments are computed with Spark's stable one-pass algorithm rather than from
    raw power sums.  Column: correlation_coefficient.
    """
    t = F.col("temperature").cast("double")
    h = F.col("humidity").cast("double")
    r = F.try_divide(F.regr_sxy(h, t), F.sqrt(F.regr_sxx(h, t) * F.regr_syy(h, t)))
    return records.agg(_clamp_unit(r).alias("correlation_coefficient"))


def temperature_humidity_correlation_reference(records: DataFrame) -> DataFrame:
    """The coefficient exactly as the original raw-sum formula gives it.

    n counts every row, while each sum skips NULLs, so with NULLs present this is
    not Pearson's r.  NULL when n is 0, a sum is NULL, or the product under the root
    is not positive.  Column: correlation_coefficient.
    """
    t = F.col("temperature").cast("double")
    h = F.col("humidity").cast("double")
    s = records.agg(
        F.count(F.lit(1)).cast("double").alias("n"),
        F.sum(t).alias("st"),
        F.sum(h).alias("sh"),
        F.sum(t * t).alias("stt"),
        F.sum(h * h).alias("shh"),
        F.sum(t * h).alias("sth"),
    )
    n, st, sh = F.col("n"), F.col("st"), F.col("sh")
    num = F.col("sth") - st * sh / n
    prod = (F.col("stt") - st * st / n) * (F.col("shh") - sh * sh / n)
    r = F.when((n > 0) & (prod > 0), num / F.sqrt(prod))
    return s.select(r.alias("correlation_coefficient"))


def weather_stability(records: DataFrame, cities: DataFrame, conditions: DataFrame) -> DataFrame:
    """Per city id: share of its joined records carrying its commonest main condition.

    Columns: city_name, country, stability_percentage (two places), highest first.
    """
    per_main = (
        _per_city_condition(records)
        .join(conditions.select("condition_id", "main"), "condition_id")
        .groupBy("city_id", "main")
        .agg(F.sum("n").alias("n"))
    )
    per_city = per_main.groupBy("city_id").agg(
        F.max("n").alias("top"), F.sum("n").alias("total")
    )
    return (
        per_city.join(cities.select("city_id", "city_name", "country"), "city_id")
        .select(
            "city_name",
            "country",
            F.round(F.col("top") / F.col("total") * 100, 2).alias("stability_percentage"),
        )
        .orderBy(F.desc("stability_percentage"))
    )


def _wind_by_city(wind: DataFrame, records: DataFrame) -> DataFrame:
    """Wind readings with the city of their record (inner on record_id)."""
    return wind.select("record_id", "wind_speed").join(
        records.select("record_id", "city_id").where(F.col("city_id").isNotNull()),
        "record_id",
    )


def avg_wind_by_country(wind: DataFrame, records: DataFrame, cities: DataFrame) -> DataFrame:
    """Mean non-null wind speed per country over wind rows, to two places, highest first.

    Columns: country, avg_wind_speed.
    """
    per_city = _wind_by_city(wind, records).groupBy("city_id").agg(
        F.sum("wind_speed").alias("s"), F.count("wind_speed").alias("c")
    )
    return (
        per_city.join(cities.select("city_id", "country"), "city_id")
        .groupBy("country")
        .agg(F.round(F.try_divide(F.sum("s"), F.sum("c")), 2).alias("avg_wind_speed"))
        .orderBy(F.desc("avg_wind_speed"))
    )


def windiest_cities(
    wind: DataFrame, records: DataFrame, cities: DataFrame, k: int = 10
) -> DataFrame:
    """The ``k`` (city_name, country) groups with the highest wind speed.

    Ties go to city_name, then country, ascending with NULL first.  Columns:
    city_name, country, max_wind_speed.
    """
    per_city = _wind_by_city(wind, records).groupBy("city_id").agg(
        F.max("wind_speed").alias("m")
    )
    return (
        per_city.join(cities.select("city_id", "city_name", "country"), "city_id")
        .groupBy("city_name", "country")
        .agg(F.max("m").alias("max_wind_speed"))
        .orderBy(
            F.desc_nulls_last("max_wind_speed"),
            F.asc_nulls_first("city_name"),
            F.asc_nulls_first("country"),
        )
        .limit(k)
    )


def latest_records(records: DataFrame) -> DataFrame:
    """The newest record of every non-null city_id: greatest recorded_at (NULL lowest),
    then highest record_id.  One aggregate, so the busiest city is reduced map-side."""
    newest = F.max(
        F.struct("recorded_at", "record_id", "temperature", "humidity", "condition_id")
    ).alias("r")
    return (
        records.where(F.col("city_id").isNotNull())
        .groupBy("city_id")
        .agg(newest)
        .select("city_id", "r.*")
    )


def latest_city_weather(
    records: DataFrame, cities: DataFrame, conditions: DataFrame, wind: DataFrame
) -> DataFrame:
    """The newest record per city, then joined (inner) with its city, wind and condition.

    The choice comes first: a newest record without a wind row drops the city, and
    one with two wind rows repeats it.  Columns: city_id, city_name, wind_speed,
    temperature, humidity, main, recorded_at.
    """
    return (
        latest_records(records)
        .join(cities.select("city_id", "city_name"), "city_id")
        .join(wind.select("record_id", "wind_speed"), "record_id")
        .join(conditions.select("condition_id", "main"), "condition_id")
        .select(
            "city_id", "city_name", "wind_speed", "temperature", "humidity", "main",
            "recorded_at",
        )
    )


def frequency_share(df: DataFrame, column: str) -> DataFrame:
    """Count and unrounded percentage of rows for each value of ``column``; NULL is a value.

    Columns: ``column``, cnt, percentage.
    """
    total = df.agg(F.count(F.lit(1))).scalar()
    return (
        df.groupBy(column)
        .agg(F.count(F.lit(1)).alias("cnt"))
        .select(column, "cnt", (F.col("cnt") * 100 / total).alias("percentage"))
    )


def _clamp_unit(c: Column) -> Column:
    """Clamp rounding overshoot into [-1, 1]; ``greatest`` skips NULLs, so keep them."""
    return F.when(c.isNotNull(), F.least(F.greatest(c, F.lit(-1.0)), F.lit(1.0)))


def daily_city_weather(records: DataFrame, cities: DataFrame) -> DataFrame:
    """Per city and UTC day of observation: record count, lowest ``temp_min``, highest
    ``temp_max`` and mean temperature and humidity; the daily table a dashboard reads.

    Records are first reduced to mergeable partial sums per (city_id, day), so the
    join with cities sees one row per city and day, and the result equals joining
    every record first.  Records without a city or time drop out.
    Columns: city_id, city_name, country, day, record_count, min_temp, max_temp,
    avg_temperature, avg_humidity.
    """
    partial = (
        records.where(F.col("city_id").isNotNull() & F.col("recorded_at").isNotNull())
        .groupBy("city_id", F.to_date("recorded_at").alias("day"))
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.min("temp_min").alias("lo"),
            F.max("temp_max").alias("hi"),
            F.sum("temperature").alias("t_sum"),
            F.count("temperature").alias("t_n"),
            F.sum(F.col("humidity").cast("bigint")).alias("h_sum"),
            F.count("humidity").alias("h_n"),
        )
    )
    joined = partial.join(cities.select("city_id", "city_name", "country"), "city_id")
    return joined.groupBy("city_id", "city_name", "country", "day").agg(
        F.sum("n").alias("record_count"),
        F.min("lo").alias("min_temp"),
        F.max("hi").alias("max_temp"),
        F.try_divide(F.sum("t_sum"), F.sum("t_n")).alias("avg_temperature"),
        F.try_divide(F.sum("h_sum").cast("double"), F.sum("h_n")).alias("avg_humidity"),
    )


# Records further than this many standard deviations from their city's monthly mean
# temperature count as anomalies.
ANOMALY_SIGMAS = 3.0


def temperature_anomalies(
    records: DataFrame, cities: DataFrame, sigmas: float = ANOMALY_SIGMAS
) -> DataFrame:
    """Records whose temperature lies more than ``sigmas`` sample standard deviations
    from the mean of their city's calendar month (UTC), with the month's statistics.

    The statistics are mergeable aggregates, so they combine map-side however many
    rows one city holds; the records then meet one statistics row per city and month.
    Months with fewer than two readings, or no spread, flag nothing.
    Columns: record_id, city_id, city_name, country, recorded_at, temperature,
    month_mean, month_stddev, z_score.
    """
    month = F.trunc(F.to_date("recorded_at"), "month")
    usable = records.where(
        F.col("city_id").isNotNull()
        & F.col("recorded_at").isNotNull()
        & F.col("temperature").isNotNull()
    ).withColumn("_month", month)
    stats = usable.groupBy("city_id", "_month").agg(
        F.avg("temperature").alias("month_mean"),
        F.stddev_samp("temperature").alias("month_stddev"),
    ).where(F.col("month_stddev") > 0)
    z = (F.col("temperature") - F.col("month_mean")) / F.col("month_stddev")
    flagged = (
        usable.select("record_id", "city_id", "_month", "recorded_at", "temperature")
        .join(stats, ["city_id", "_month"])
        .withColumn("z_score", z)
        .where(F.abs(F.col("z_score")) > F.lit(sigmas))
    )
    return flagged.join(cities.select("city_id", "city_name", "country"), "city_id").select(
        "record_id", "city_id", "city_name", "country", "recorded_at", "temperature",
        "month_mean", "month_stddev", "z_score",
    )

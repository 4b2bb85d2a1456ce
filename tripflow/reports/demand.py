"""Ridership over time. All window functions run over counts pre-aggregated by day, month or hour."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripflow.functions.months import month_number
from tripflow.functions.numeric import relative_change
from tripflow.functions.time import (
    duration_minutes,
    start_of_day,
    month_label,
    month_start,
    name_of_weekday,
    utc_date,
    utc_hour,
)
from tripflow.models.definitions import (
    RIDER_AND_BIKE,
    count_trips,
    customer_type,
    rideable_type,
)
from tripflow.operators.daily import fill_missing_days, start_date_range
from tripflow.operators.running import cumulative_window

BASELINE_WEEKS = 4


def daily_trips_trend(trips: DataFrame) -> DataFrame:
    """Return gap-filled daily trip counts per rider and bike type, with a 7-day moving average and a running total."""
    daily = count_trips(
        _drop_null_start_times(trips),
        customer_type(),
        rideable_type(),
        utc_date("started_at").alias("day"),
    )
    series = fill_missing_days(
        daily, RIDER_AND_BIKE, "TripsCount", *start_date_range(trips)
    ).withColumnRenamed("day", "date")
    running_window = cumulative_window(RIDER_AND_BIKE, "date")
    return series.select(
        *RIDER_AND_BIKE,
        start_of_day("date").alias("Day"),
        "TripsCount",
        F.avg("TripsCount")
        .over(running_window.rowsBetween(-6, 0))
        .alias("average_7_days"),
        F.sum("TripsCount").over(running_window).alias("running_total"),
    )


def monthly_growth(trips: DataFrame) -> DataFrame:
    """Return month-over-month and year-over-year trip growth per rider type."""
    monthly = count_trips(
        _drop_null_start_times(trips),
        customer_type(),
        month_start("started_at").alias("first_day"),
    )
    month_window = Window.partitionBy("CustomerType").orderBy(month_number("first_day"))
    count = F.col("TripsCount")
    prev_month, prev_year = (
        F.coalesce(F.sum(count).over(month_window.rangeBetween(-n, -n)), F.lit(0))
        for n in (1, 12)
    )
    with_prior_periods = monthly.select(
        "CustomerType",
        month_label("first_day").alias("month"),
        count,
        prev_month.alias("previous_month_trips"),
        prev_year.alias("previous_year_trips"),
    )
    return with_prior_periods.withColumns(
        {
            "month_growth": relative_change(count, F.col("previous_month_trips")),
            "year_growth": relative_change(count, F.col("previous_year_trips")),
            "share": count / F.sum(count).over(Window.partitionBy("month")),
        }
    )


def ridership_subtotals(trips: DataFrame) -> DataFrame:
    """Return trip counts and mean minutes by month, rider type and bike type, with all subtotals and the grand total.

    The cube runs on pre-aggregated totals to avoid expanding each trip into eight grouping sets.
    """
    minutes = duration_minutes()
    base_totals = trips.groupBy(
        month_start("started_at").alias("month"), customer_type(), rideable_type()
    ).agg(
        F.count("*").alias("trips"),
        F.sum(minutes).alias("minutes"),
        F.count(minutes).alias("timed"),
    )
    grouping_flags = {
        "all_months": "month",
        "all_customers": "CustomerType",
        "all_bikes": "RideableType",
    }
    return (
        base_totals.withColumn("month", month_label("month"))
        .cube(*grouping_flags.values())
        .agg(
            *(
                (F.grouping(dimension) == 1).alias(flag)
                for flag, dimension in grouping_flags.items()
            ),
            F.sum("trips").alias("TripsCount"),
            F.try_divide(F.sum("minutes"), F.sum("timed")).alias("mean_minutes"),
        )
    )


def hourly_demand_profile(trips: DataFrame) -> DataFrame:
    """Return total trips, mean trips per day and share of trips by rider type, weekday and hour."""
    weekday = F.dayofweek(utc_date("started_at")).alias("weekday")
    hourly = count_trips(
        _drop_null_start_times(trips),
        customer_type(),
        weekday,
        utc_hour("started_at").alias("hour"),
    )
    first_date, last_date = start_date_range(trips)
    days_until_weekday = F.pmod(F.col("weekday") - F.dayofweek(first_date), F.lit(7))
    weekday_occurrences = (
        F.floor((F.datediff(last_date, first_date) - days_until_weekday) / 7) + 1
    )
    count = F.col("TripsCount")
    return hourly.select(
        "CustomerType",
        name_of_weekday(F.col("weekday")).alias("DayOfWeek"),
        "hour",
        count,
        (count / weekday_occurrences).alias("trips_per_day"),
        (count / F.sum(count).over(Window.partitionBy("CustomerType"))).alias("share"),
    )


def unusual_demand_days(trips: DataFrame) -> DataFrame:
    """Return days with under half, or over twice, the mean trip count for that weekday in the previous four weeks."""
    daily = fill_missing_days(
        count_trips(_drop_null_start_times(trips), utc_date("started_at").alias("day")),
        [],
        "TripsCount",
    )
    baseline_window = (
        Window.partitionBy(F.dayofweek("day"))
        .orderBy("day")
        .rowsBetween(-BASELINE_WEEKS, -1)
    )
    count = F.col("TripsCount")
    expected = F.col("expected")
    has_full_baseline = F.count("*").over(baseline_window) == BASELINE_WEEKS
    with_baseline = daily.withColumn(
        "expected", F.when(has_full_baseline, F.avg(count).over(baseline_window))
    )
    anomaly_type = F.when(count < expected / 2, "low").when(
        count > expected * 2, "high"
    )
    return with_baseline.withColumn("kind", anomaly_type).filter(
        F.col("kind").isNotNull()
    )


def _drop_null_start_times(trips: DataFrame) -> DataFrame:
    return trips.filter(F.col("started_at").isNotNull())

"""Day-ahead forecasts of departures per station.

Per-station history is sparse and noisy, while weather and seasonality affect the whole system. A single regression
pooled across stations therefore combines each station's trailing means with its share of the system-wide means.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tripflow.functions.time import utc_date
from tripflow.learning.linear import fit_linear
from tripflow.models.definitions import station_name
from tripflow.operators.daily import fill_missing_days
from tripflow.operators.running import cumulative_window
from tripflow.scratch import materialize

_SHARE_WINDOW_DAYS = 84
_WEEKDAY_LOOKBACK_WEEKS = 8


def forecast_station_demand(
    trips: DataFrame, cut_off: date, last_day: date
) -> DataFrame:
    """Return actual and forecast daily departures from `cut_off` to `last_day` for stations seen before `cut_off`.

    The model is trained on days before the cut-off, and each forecast uses only data from preceding days.
    """
    departures = trips.select(
        station_name("start"), utc_date("started_at").alias("day")
    ).dropna()
    in_range = departures.filter(F.col("day") <= last_day)
    station_counts = materialize(
        in_range.groupBy("Station", "day").agg(F.count("*").alias("actual"))
    )
    system_counts = station_counts.groupBy("day").agg(F.sum("actual").alias("system"))
    series = fill_missing_days(
        station_counts, ["Station"], "actual", last=F.lit(last_day)
    ).join(system_counts, "day", "left")

    window = cumulative_window(["Station"], "day")
    running_totals = {
        f"{col_name}_so_far": F.sum(col_name).over(window)
        for col_name in ("actual", "system")
    }
    with_totals = series.fillna(0, "system").withColumns(
        {**running_totals, "first_day": F.min("day").over(window)}
    )
    features = _features()
    with_features = with_totals.withColumns(features).filter(
        F.col("first_day") < cut_off
    )
    history = materialize(with_features.select("Station", "day", "actual", *features))

    feature_cols = [F.col(col_name) for col_name in features]
    model = fit_linear(
        history.filter(F.col("day") < cut_off),
        feature_cols,
        F.col("actual"),
        intercept=False,
    )
    forecast = F.greatest(model.score(feature_cols), F.lit(0.0))
    return history.filter(F.col("day") >= cut_off).select(
        "Station", "day", "actual", forecast.alias("forecast")
    )


def _features() -> dict[str, Column]:
    share = F.try_divide(
        _trailing_mean("actual", _SHARE_WINDOW_DAYS),
        _trailing_mean("system", _SHARE_WINDOW_DAYS),
    )
    return {
        "own_week": _trailing_mean("actual", 7),
        "own_month": _trailing_mean("actual", 28),
        "own_weekday": _same_weekday_mean("actual"),
        "shared_yesterday": share * _trailing_mean("system", 1),
        "shared_week": share * _trailing_mean("system", 7),
        "shared_month": share * _trailing_mean("system", 28),
        "shared_weekday": share * _same_weekday_mean("system"),
    }


def _trailing_mean(col_name: str, days: int) -> Column:
    """Return the mean of up to `days` preceding days, excluding the current day, computed from running totals."""
    total = (
        F.col(f"{col_name}_so_far")
        - F.col(col_name)
        - F.lag(f"{col_name}_so_far", days + 1, 0).over(_station_day_window())
    )
    return F.try_divide(total, F.least(F.datediff("day", "first_day"), F.lit(days)))


def _same_weekday_mean(col_name: str) -> Column:
    return (
        sum(
            F.lag(col_name, 7 * weeks, 0).over(_station_day_window())
            for weeks in range(1, _WEEKDAY_LOOKBACK_WEEKS + 1)
        )
        / _WEEKDAY_LOOKBACK_WEEKS
    )


def _station_day_window() -> WindowSpec:
    return Window.partitionBy("Station").orderBy("day")

"""A year-ahead forecast of each employee's monthly order volume.

Per-employee data is too sparse to estimate seasonality, so seasonality and trend are fitted
on company totals and the forecast is allocated by each employee's historical share.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderloom.functions import calendar_year, month_end
from orderloom.reports.views import count_orders_by
from orderloom.workspace import materialize

# Half-life of the exponential decay used to weight historical orders.
_HALF_LIFE_YEARS = 2


def forecast_monthly_volume(orders: DataFrame, year: int) -> DataFrame:
    """Return the `forecast` and actual `volume` for each month of `year`, per employee with earlier orders."""
    years_ahead = (calendar_year("order_date") - year).alias("years_ahead")
    counts = materialize(
        count_orders_by(
            orders, "employee_name", years_ahead, F.month("order_date").alias("month")
        )
    )
    history = counts.where(F.col("years_ahead") < 0)
    actuals = counts.where(F.col("years_ahead") == 0).drop("years_ahead")

    weighted_volume = F.sum(F.col("volume") * _weight())
    employee_shares = (
        history.groupBy("employee_name")
        .agg(weighted_volume.alias("recent_volume"))
        .withColumn(
            "share",
            F.try_divide("recent_volume", history.agg(weighted_volume).scalar()),
        )
    )
    employee_months = employee_shares.withColumn(
        "month", F.explode(F.sequence(F.lit(1), F.lit(12)))
    )
    return (
        # Broadcast the company forecast, which has at most twelve rows.
        employee_months.join(F.broadcast(_company_forecast(history)), "month", "left")
        .join(actuals, ["employee_name", "month"], "left")
        .select(
            "employee_name",
            month_end(F.make_date(F.lit(year), "month", F.lit(1))).alias("month_end"),
            F.coalesce("volume", F.lit(0)).alias("volume"),
            F.round(
                F.greatest(F.col("share") * F.col("company_volume"), F.lit(0.0)), 4
            ).alias("forecast"),
        )
    )


def _company_forecast(history: DataFrame) -> DataFrame:
    """Extrapolate each calendar month's level using a single relative trend fitted across all months.

    Months with no orders are treated as missing data rather than zero.
    """

    def ewma(value: Column) -> Column:
        return F.try_divide(F.sum(value * _weight()), F.sum(_weight()))

    time = F.col("years_ahead")
    volume = F.col("volume")
    totals = history.groupBy("month", "years_ahead").agg(
        F.sum("volume").alias("volume")
    )
    monthly_stats = totals.groupBy("month").agg(
        ewma(volume).alias("level"),
        ewma(time).alias("centre"),
        (ewma(time * volume) - ewma(time) * ewma(volume)).alias("covariance"),
        F.when(F.count("*") > 1, ewma(time * time) - ewma(time) * ewma(time)).alias(
            "variance"
        ),
    )
    # An unpartitioned window is safe here because there are at most twelve rows.
    global_window = Window.partitionBy()
    weighted_variance = F.sum(F.col("variance") * F.col("level")).over(global_window)
    trend = F.try_divide(F.sum("covariance").over(global_window), weighted_variance)
    growth_factor = 1 - F.coalesce(trend, F.lit(0.0)) * F.col("centre")
    return monthly_stats.select(
        "month", (F.col("level") * growth_factor).alias("company_volume")
    )


def _weight() -> Column:
    return F.pow(2.0, F.col("years_ahead") / _HALF_LIFE_YEARS)

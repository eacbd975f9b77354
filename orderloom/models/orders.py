"""Order-level predictions: non-delivery risk, lead time and employee assignment.

Each function trains on orders placed before `cutoff` and scores those placed on or after it.
Actual outcomes of scored orders are returned alongside the predictions and never leak into them.
"""

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.analytics.trends import lead_time_days
from orderloom.models.effects import EffectsModel
from orderloom.operators.dedup import dedup_by_priority
from orderloom.operators.selection import filter_period
from orderloom.operators.skew import lookup
from orderloom.workspace import materialize

# A binary outcome carries less information per order than a duration, so it needs stronger priors.
# Fit customers last: they are correlated with employees and would otherwise absorb the employee effects.
_RISK_PRIOR_ROWS = {"month": 200, "employee_id": 50, "customer_id": 30}
_LEAD_TIME_PRIOR_ROWS = {"month": 20, "employee_id": 3, "customer_id": 3}


def predict_non_delivery(history: DataFrame, cutoff: date) -> DataFrame:
    """Predict each new order's non-delivery `risk` from its month, employee and customer."""
    labelled = history.withColumns(
        {"undelivered": F.col("shipped_date").isNull(), "month": F.month("order_date")}
    )
    train, test = _split_at_cutoff(labelled, cutoff)
    model = EffectsModel.fit(train, "undelivered", _RISK_PRIOR_ROWS, logistic=True)
    return model.predict(test, "risk").select("order_id", "undelivered", "risk")


def predict_lead_time(history: DataFrame, cutoff: date) -> DataFrame:
    """Predict each new order's lead time in days from its month, employee and customer.

    The target is log-transformed, so effects are multiplicative and the mean is close to the median.
    """
    days = F.when(lead_time_days() >= 0, lead_time_days())
    train, test = _split_at_cutoff(
        history.withColumns({"actual_days": days, "month": F.month("order_date")}),
        cutoff,
    )
    labelled = train.where(F.col("actual_days").isNotNull()).withColumn(
        "log_days", F.log1p("actual_days")
    )
    scored = EffectsModel.fit(labelled, "log_days", _LEAD_TIME_PRIOR_ROWS).predict(
        test, "log_days"
    )
    return scored.select(
        "order_id",
        "actual_days",
        F.greatest(F.expm1("log_days"), F.lit(0.0)).alias("predicted_days"),
    )


def suggest_employee(
    history: DataFrame, employees: DataFrame, cutoff: date
) -> DataFrame:
    """Suggest the customer's most frequent employee for each new order, breaking ties by recency.

    Unseen customers fall back to the employee with the most orders. Ids not in `employees` are treated as null.
    """
    employee_lookup = employees.select(
        "employee_id", F.col("employee_id").alias("owner")
    )
    train, test = _split_at_cutoff(
        lookup(history, employee_lookup, ["employee_id"]), cutoff
    )
    order_stats = materialize(
        train.where(F.col("owner").isNotNull())
        .groupBy("customer_id", F.col("owner").alias("usual"))
        .agg(F.count("*").alias("volume"), F.max("order_date").alias("latest"))
    )
    top_employees = dedup_by_priority(
        order_stats, ["customer_id"], [F.desc("volume"), F.desc("latest"), "usual"]
    )
    employee_totals = order_stats.groupBy("usual").agg(F.sum("volume").alias("volume"))
    fallback_employee = employee_totals.agg(
        F.max_by("usual", F.struct("volume", "usual"))
    ).scalar()
    orders = test.select("order_id", "customer_id", F.col("owner").alias("employee_id"))
    return lookup(
        orders,
        top_employees.select("customer_id", "usual"),
        ["customer_id"],
        match_nulls=True,
    ).select(
        "order_id",
        "employee_id",
        F.coalesce("usual", fallback_employee).alias("suggested_employee_id"),
    )


def _split_at_cutoff(orders: DataFrame, cutoff: date) -> tuple[DataFrame, DataFrame]:
    return filter_period(orders, end=cutoff - timedelta(days=1)), filter_period(
        orders, start=cutoff
    )

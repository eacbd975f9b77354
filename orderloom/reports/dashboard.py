"""Report job: apply a filter to the stored mart and write every dashboard view."""

import logging
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from datetime import date

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom import schema
from orderloom.functions import day_literal, format_day
from orderloom.operators.columns import conform_to_schema, union_sources
from orderloom.operators.ordering import sort_newest_first
from orderloom.operators.selection import ReportFilter
from orderloom.reports import views
from orderloom.sources.mart import open_mart
from orderloom.sources.store import TableStore

log = logging.getLogger(__name__)

CHART_SCHEMA = schema.layout(
    view_name=schema.STRING,
    month_end=schema.DATE,
    order_date=schema.TIMESTAMP,
    company_name=schema.STRING,
    employee_name=schema.STRING,
    status=schema.STRING,
    volume=schema.LONG,
)


@dataclass(frozen=True)
class Report:
    """The dashboard tables for one filter selection."""

    period: DataFrame
    kpis: DataFrame
    status: DataFrame
    monthly: DataFrame
    top_customers: DataFrame
    employees: DataFrame
    olap: DataFrame
    orders: DataFrame

    def chart_rows(self) -> DataFrame:
        """Union the order total and the five chart views; columns a view does not group by are null."""
        charts = {
            "total": self.kpis.select(F.col("total_orders").alias("volume")),
            "status": self.status,
            "monthly": self.monthly,
            "top_customers": self.top_customers,
            "employees": self.employees,
            "olap": self.olap,
        }
        return union_sources(
            conform_to_schema(df, CHART_SCHEMA, {"view_name": name})
            for name, df in charts.items()
        )


def report(
    spark: SparkSession,
    mart_path: str,
    report_path: str,
    report_filter: ReportFilter = ReportFilter(),
) -> Report:
    """Build and write all report tables, replacing any previous report in a single commit."""
    mart_df = open_mart(spark, mart_path)
    filtered_df = report_filter.apply(mart_df)
    store = TableStore(spark, report_path)

    def deliver(**tables: DataFrame) -> dict[str, DataFrame]:
        # Write concurrently so the short final stages of one table do not leave the cluster idle.
        with ThreadPoolExecutor(len(tables)) as pool:
            futures = [
                pool.submit(inheritable_thread_target(spark)(store.replace), *table)
                for table in tables.items()
            ]
        return {name: future.result() for name, future in zip(tables, futures)}

    base_tables = deliver(
        period=format_period_labels(mart_df, report_filter),
        employee_months=views.monthly_volume(filtered_df, "employee_name"),
        top_customers=views.top_customer_status(filtered_df),
        olap=views.olap_volume(filtered_df),
        orders=sort_newest_first(filtered_df.select(*schema.MART.names)),
    )
    # Derive four views from the counts per month, employee and status to save three scans.
    employee_months_df = base_tables.pop("employee_months")

    def sum_volume_by(*keys: str) -> DataFrame:
        return employee_months_df.groupBy(*keys).agg(F.sum("volume").alias("volume"))

    derived_tables = deliver(
        monthly=sum_volume_by("month_end", "status"),
        employees=sum_volume_by("employee_name", "status"),
        kpis=views.compute_kpis_from_volumes(employee_months_df),
        status=views.with_share(sum_volume_by("status")),
    )
    store.commit()
    log.info("stored the report for %s in %s", report_filter, report_path)
    # Sort again because Spark does not guarantee row order when reading files back.
    return Report(
        **(
            base_tables
            | derived_tables
            | {"orders": sort_newest_first(base_tables["orders"])}
        )
    )


def format_period_labels(mart_df: DataFrame, report_filter: ReportFilter) -> DataFrame:
    """Format the period's start and end labels; an unset bound defaults to the mart's min or max date."""

    def format_label(filter_date: date | None, bound_col: str) -> Column:
        return format_day(
            views.date_bounds(mart_df).select(bound_col).scalar()
            if filter_date is None
            else day_literal(filter_date)
        )

    return mart_df.sparkSession.range(1, numPartitions=1).select(
        format_label(report_filter.start, "min_date").alias("start_label"),
        format_label(report_filter.end, "max_date").alias("end_label"),
    )

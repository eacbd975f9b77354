"""Batch jobs exposed as queries over a folder of input tables, each with its SQL equivalent.

Each query runs its job in a new scratch path under the shared folder and returns the job's output.
"""

from collections.abc import Sequence
from dataclasses import replace
from datetime import date
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.functions import calendar_day, day_literal
from orderloom.operators.cleaning import (
    clean_orders,
    clean_sheet,
    drop_undated,
    with_delivery_status,
)
from orderloom.operators.columns import union_sources
from orderloom.operators.dedup import (
    SHEET_PRIORITY,
    consolidate,
    prune_history,
    deduplicate_sheet_orders,
)
from orderloom.plans.backfill import backfill_year
from orderloom.plans.build import MartBuild
from orderloom.plans.compare import compare_volumes, compute_change_impact
from orderloom.plans.extract import (
    OrderSources,
    extract,
    extract_history,
    extract_lookup_tables,
    read_raw_stage,
)
from orderloom.plans.load import load, load_final_csv
from orderloom.plans.order_history import (
    MonthlyVolumes,
    OrderHistory,
    get_orders_as_of,
    build_status_periods,
    apply_order_changes,
)
from orderloom.plans.release import (
    MIN_VOLUME_RATIO,
    count_orders_by_month,
    release_mart,
)
from orderloom.plans.sheet_merge import MergedStage
from orderloom.plans.star_schema import StarSchema
from orderloom.plans.transform import transform
from orderloom.reports.views import monthly_volume, count_orders_by
from orderloom.sources.final_csv import read_final_csv
from orderloom.sources.mart import read_mart_with_position, open_mart
from orderloom.sources.store import TableStore
from orderloom.sources.tables import read_table, read_tables
from orderloom.sql_parts import (
    CHANGED_HISTORY,
    DATED,
    LOOKUPS,
    MART,
    RAW,
    RAW_COLUMNS,
    STATUS,
    extracted,
    stage_orders_sql,
)
from orderloom.workspace import Workspace, make_scratch_path


def snapshot_reference_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Return the customer and employee lookup tables with cleaned ids and full names.

    With `OrderSources.from_database`, the same job reads them from a SQL database.
    """
    return extract_lookup_tables(spark, OrderSources.from_tables(folder))


SNAPSHOT_REFERENCE_TABLES_SQL = f"WITH {LOOKUPS} SELECT * FROM lists"


def read_order_history(spark: SparkSession, folder: str) -> DataFrame:
    """Return the full order history with customer and employee names.

    With `OrderSources.from_database`, the same job reads a SQL table or query.
    """
    return extract_history(spark, OrderSources.from_tables(folder))


READ_ORDER_HISTORY_SQL = """
SELECT order_id, customer_id, company_name, employee_id, first_name || ' ' || last_name AS employee_name,
    order_date, shipped_date, 'SQL_Server' AS source
FROM db_orders LEFT JOIN db_customers USING (customer_id) LEFT JOIN db_employees USING (employee_id)"""


def extract_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Run the extract job and return the raw stage, one row per order."""
    path = make_scratch_path(spark, "raw")
    extract(spark, OrderSources.from_tables(folder), path)
    return read_raw_stage(spark, path)


EXTRACT_ORDERS_SQL = f"WITH {RAW} SELECT {RAW_COLUMNS} FROM raw"


def load_mart(spark: SparkSession, folder: str) -> DataFrame:
    """Stage `stage_orders`, run the load job and return the mart numbered in its stored order."""
    workspace = Workspace(spark)
    transform(read_table(spark, folder, "stage_orders"), workspace.path("staging"))
    load(spark, workspace.path("staging"), workspace.path("mart"))
    return read_mart_with_position(spark, workspace.path("mart"))


def publish_final_csv(
    spark: SparkSession, folder: str, first_run_start: date = date(2025, 1, 1)
) -> DataFrame:
    """Publish the final table as CSV to the same path three times, then read it back.

    The first run includes only orders on or after `first_run_start`; the other two include all orders.
    """
    workspace = Workspace(spark)
    raw = read_table(spark, folder, "stage_orders")
    _, recent = _split_into_batches(raw, "order_date", [first_run_start])
    for df in (recent, raw, raw):
        transform(df, workspace.path("staging"))
        load_final_csv(spark, workspace.path("staging"), workspace.path("final"))
    return read_final_csv(spark, workspace.path("final"))


def gate_mart_release(
    spark: SparkSession, folder: str, min_volume_ratio: float = MIN_VOLUME_RATIO
) -> DataFrame:
    """Try to release two candidate marts, one built during a worksheet outage and one after the database changes.

    For each run and month, return both volumes, the check results and the volume published afterwards.
    """
    table_names = (
        "db_orders",
        "db_order_changes",
        "sheet_orders",
        "db_customers",
        "db_employees",
    )
    history, changes, sheet, *lookup_tables = read_tables(spark, folder, *table_names)
    workspace = Workspace(spark)
    build = MartBuild(spark, workspace.path("build"))
    build.run(OrderSources.from_tables(folder))
    run_results = []
    for run_no, inputs in enumerate(
        [(history, None), (apply_order_changes(history, changes), sheet)], start=1
    ):
        candidate = clean_orders(consolidate(*inputs, *lookup_tables))
        release = release_mart(
            candidate,
            build.path("load"),
            workspace.path(f"candidate_{run_no}"),
            min_volume_ratio,
        )
        monthly_checks = release.months.withColumn("released", F.lit(release.released))
        run_result = monthly_checks.join(
            count_orders_by_month(build.mart(), "volume_after"), "month_end", "left"
        ).fillna(0)
        run_results.append(
            workspace.materialize(run_result.select(F.lit(run_no).alias("run_no"), "*"))
        )
    return union_sources(run_results)


GATE_MART_RELEASE_SQL = f"""
WITH {MART}, {CHANGED_HISTORY}, new_raw AS ({extracted("changed_history")}), counts AS (
    SELECT last_day(order_date) AS month_end, count(*) FILTER (run = 0) AS first_mart,
        count(*) FILTER (run = 1) AS outage, count(*) FILTER (run = 2) AS changed
    FROM (SELECT 0 AS run, order_date FROM mart UNION ALL SELECT 1, order_date FROM db_orders
        UNION ALL SELECT 2, order_date FROM new_raw)
    WHERE order_date IS NOT NULL GROUP BY ALL),
run_1 AS (
    SELECT *, 10 * outage >= 9 * first_mart AS passed, bool_and(passed) OVER () AS released,
        if(released, outage, first_mart) AS second_mart
    FROM counts),
run_2 AS (
    SELECT month_end, second_mart, changed, 10 * changed >= 9 * second_mart AS holds,
        bool_and(holds) OVER () AS all_hold
    FROM run_1)
SELECT 1 AS run_no, month_end, first_mart AS published_volume, outage AS candidate_volume, passed, released,
    second_mart AS volume_after
FROM run_1 WHERE first_mart + outage > 0
UNION ALL SELECT 2, *, if(all_hold, changed, second_mart) FROM run_2 WHERE second_mart + changed > 0"""


def build_star_schema(
    spark: SparkSession, folder: str, cutoffs: Sequence[date] = (date(2025, 1, 1),)
) -> DataFrame:
    """Load `stage_orders` into a star schema one period at a time, and return the facts joined to their dimensions.

    The last load runs twice to simulate a job retry.
    """
    star = StarSchema(spark, make_scratch_path(spark, "star"))
    batches = list(
        enumerate(
            _split_into_batches(
                clean_orders(read_table(spark, folder, "stage_orders")),
                "order_date",
                cutoffs,
            )
        )
    )
    for batch_no, staging in batches + batches[-1:]:
        star.load(staging, load_id=f"period {batch_no}")
    return star.orders()


BUILD_STAR_SCHEMA_SQL = f"""
WITH {DATED}, loaded AS (
    SELECT *, min(order_date) OVER (PARTITION BY customer_id, company_name) >= '2025-01-01' AS late_customer,
        min(order_date) OVER (PARTITION BY employee_id, employee_name) >= '2025-01-01' AS late_employee
    FROM dated)
SELECT strftime(order_date, '%Y%m%d')::INT AS date_key,
    dense_rank() OVER (ORDER BY late_customer, customer_id NULLS FIRST, company_name) AS customer_key,
    dense_rank() OVER (ORDER BY late_employee, employee_id NULLS FIRST, employee_name) AS employee_key,
    last_day(order_date) AS month_end, * EXCLUDE (late_customer, late_employee)
FROM loaded"""


def build_mart_end_to_end(spark: SparkSession, folder: str) -> DataFrame:
    """Run extract, transform and load, and return the published mart."""
    build = MartBuild(spark, make_scratch_path(spark, "build"))
    build.run(OrderSources.from_tables(folder))
    return build.mart()


BUILD_MART_END_TO_END_SQL = f"WITH {MART} SELECT * FROM mart"


def resume_after_stop(spark: SparkSession, folder: str) -> DataFrame:
    """Run only the extract stage, resume in a second run without the sources, and return the run log."""
    path = make_scratch_path(spark, "build")
    MartBuild(spark, path).run(OrderSources.from_tables(folder), stages=["extract"])
    resumed_build = MartBuild(spark, path)
    resumed_build.resume()
    return resumed_build.ledger()


RESUME_AFTER_STOP_SQL = f"""
WITH {MART}, counts AS (
    SELECT (SELECT count(*) FROM db_orders) + (SELECT count(*) FROM sheet_orders) AS source_rows,
        (SELECT count(*) FROM raw) AS raw_rows, (SELECT count(*) FROM mart) AS mart_rows)
SELECT 'extract' AS stage, 1 AS finished_in_run, source_rows AS rows_in, raw_rows AS rows_out FROM counts
UNION ALL SELECT 'transform', 2, raw_rows, mart_rows FROM counts
UNION ALL SELECT 'load', 2, mart_rows, mart_rows FROM counts"""


def monthly_volume_from_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Compute monthly volume by status directly from the sources, skipping the unneeded name lookups."""
    history, sheet = read_tables(spark, folder, "db_orders", "sheet_orders")
    date_cols = ["order_date", "shipped_date"]
    deduped_sheet = deduplicate_sheet_orders(
        clean_sheet(sheet).select("order_id", *SHEET_PRIORITY, *date_cols),
        prune_history(history, sheet),
    )
    return monthly_volume(
        with_delivery_status(
            drop_undated(
                history.select(*date_cols).union(deduped_sheet.select(*date_cols))
            )
        )
    )


MONTHLY_VOLUME_FROM_SOURCES_SQL = f"""
WITH {MART} SELECT last_day(order_date) AS month_end, status, count(*) AS volume FROM mart GROUP BY ALL"""


def backfill_mart_year(spark: SparkSession, folder: str, year: int = 2024) -> DataFrame:
    """Publish a mart without the worksheets, backfill `year` with them, and count orders by year, source and status."""
    sources = OrderSources.from_tables(folder)
    build = MartBuild(spark, make_scratch_path(spark, "build"))
    build.run(replace(sources, sheet=None))
    backfill_year(spark, sources, build.path("load"), year)
    return count_orders_by(
        open_mart(spark, build.path("load")), "order_year", "source", "status"
    )


BACKFILL_MART_YEAR_SQL = f"""
WITH {MART}
SELECT year(order_date)::INT AS order_year, source, status, count(*) AS volume
FROM mart WHERE source = 'SQL_Server' OR year(order_date) = 2024 GROUP BY ALL"""


def merge_sheet_batches(
    spark: SparkSession,
    folder: str,
    cutoffs: Sequence[date] = (date(2025, 1, 1), date(2025, 7, 1)),
) -> DataFrame:
    """Initialize a raw stage with the workbooks saved before the first cutoff, then merge in the later ones.

    The last batch is merged twice to simulate a job retry.
    """
    history, sheet, *lookup_tables = read_tables(
        spark, folder, "db_orders", "sheet_orders", "db_customers", "db_employees"
    )
    initial_batch, *incremental_batches = _split_into_batches(
        sheet, "saved_at", cutoffs
    )
    stage = MergedStage(spark, make_scratch_path(spark, "raw"))
    stage.start(history, initial_batch, *lookup_tables)
    numbered_batches = list(enumerate(incremental_batches, start=2))
    for batch_no, batch in numbered_batches + numbered_batches[-1:]:
        stage.merge(batch, *lookup_tables, batch_no)
    return stage.read()


MERGE_SHEET_BATCHES_SQL = f"""
WITH {RAW}
SELECT {RAW_COLUMNS}, CASE WHEN source = 'SQL_Server' THEN 0 WHEN saved_at < '2025-01-01' THEN 1
    WHEN saved_at < '2025-07-01' THEN 2 ELSE 3 END AS batch_no
FROM raw"""


def upsert_order_changes(
    spark: SparkSession, folder: str, cutoffs: Sequence[date] = (date(2025, 7, 1),)
) -> DataFrame:
    """Store the order history, apply its changes in batches by arrival time, and return the result."""
    history = OrderHistory(TableStore(spark, make_scratch_path(spark, "history")))
    history.start(read_table(spark, folder, "db_orders"))
    history.store.commit()
    for batch in _split_into_batches(
        read_table(spark, folder, "db_order_changes"), "received_at", cutoffs
    ):
        history.apply(batch)
        history.store.commit()
    return history.orders()


UPSERT_ORDER_CHANGES_SQL = f"WITH {CHANGED_HISTORY} SELECT * FROM changed_history"


def refresh_monthly_volume(spark: SparkSession, folder: str) -> DataFrame:
    """Update the stored monthly volumes from the order changes, and return a before/after comparison."""
    volumes = MonthlyVolumes(
        TableStore(spark, make_scratch_path(spark, "volumes")),
        read_table(spark, folder, "db_orders"),
    )
    volumes.start()
    volumes.store.commit()
    before = volumes.read()
    volumes.apply(read_table(spark, folder, "db_order_changes"))
    volumes.store.commit()
    return compare_volumes(before, volumes.read())


REFRESH_MONTHLY_VOLUME_SQL = f"""
WITH {CHANGED_HISTORY}
SELECT last_day(order_date) AS month_end, {STATUS} AS status, count(*) FILTER (NOT changed) AS volume_before,
    count(*) FILTER (changed) AS volume_after, volume_after - volume_before AS delta
FROM (SELECT *, false AS changed FROM db_orders UNION ALL BY NAME SELECT *, true AS changed FROM changed_history)
WHERE order_date IS NOT NULL GROUP BY 1, 2"""


def compare_mart_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Return the orders added, removed or changed when the mart is rebuilt after the database changes."""
    table_names = (
        "db_orders",
        "db_order_changes",
        "sheet_orders",
        "db_customers",
        "db_employees",
    )
    return compute_change_impact(*read_tables(spark, folder, *table_names))


COMPARE_MART_RUNS_SQL = f"""
WITH {MART}, {CHANGED_HISTORY}, new_raw AS ({extracted("changed_history")}), new_mart AS ({stage_orders_sql("new_raw")})
SELECT coalesce(o.order_id, n.order_id) AS order_id,
    CASE WHEN o.source IS NULL THEN 'added' WHEN n.source IS NULL THEN 'removed' ELSE 'changed' END AS difference,
    o.source AS old_source, n.source AS new_source, o.status AS old_status, n.status AS new_status
FROM mart o FULL JOIN new_mart n ON o.order_id IS NOT DISTINCT FROM n.order_id
WHERE o IS DISTINCT FROM n"""


def order_history_as_of(
    spark: SparkSession, folder: str, as_of_date: date = date(2025, 6, 30)
) -> DataFrame:
    """Return a point-in-time snapshot of the order history, for reproducing past reports."""
    return get_orders_as_of(
        *read_tables(spark, folder, "db_orders", "db_order_changes"), as_of_date
    )


ORDER_HISTORY_AS_OF_SQL = """
SELECT order_id, customer_id, employee_id, order_date, shipped_date
FROM (SELECT * FROM db_orders UNION ALL BY NAME SELECT * FROM db_order_changes WHERE changed_at < '2025-07-01')
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY change_id DESC NULLS LAST) = 1
    AND change_kind IS DISTINCT FROM 'delete'"""


def delivery_status_history(spark: SparkSession, folder: str) -> DataFrame:
    """Return the delivery status history of each order as validity periods."""
    return build_status_periods(
        *read_tables(spark, folder, "db_orders", "db_order_changes")
    )


DELIVERY_STATUS_HISTORY_SQL = f"""
WITH entries AS (
    SELECT DISTINCT order_id, change_id, changed_at,
        CASE WHEN change_kind = 'delete' THEN 'deleted' ELSE {STATUS} END AS status
    FROM (SELECT * FROM db_orders UNION ALL BY NAME SELECT * FROM db_order_changes)),
openings AS (
    SELECT * FROM entries
    QUALIFY status IS DISTINCT FROM lag(status) OVER (PARTITION BY order_id ORDER BY change_id NULLS FIRST))
SELECT order_id, (row_number() OVER later)::INT AS version_no, status, changed_at AS valid_from,
    lead(changed_at) OVER later AS valid_to
FROM openings WINDOW later AS (PARTITION BY order_id ORDER BY change_id NULLS FIRST)"""


def _split_into_batches(
    df: DataFrame, time_col: str, cutoffs: Sequence[date]
) -> list[DataFrame]:
    """Split `df` into batches by `time_col`, starting a new batch on each cutoff date."""
    cutoff_conditions = [
        calendar_day(time_col) >= day_literal(cutoff) for cutoff in cutoffs
    ]
    return [
        df.where(on_or_after_start & ~on_or_after_end)
        for on_or_after_start, on_or_after_end in pairwise(
            [F.lit(True), *cutoff_conditions, F.lit(False)]
        )
    ]

"""Test the CLI end to end, from input files to reports."""

from orderloom import schema
from orderloom.cli import main
from orderloom.sources.csv_tables import read_csv
from orderloom.sources.mart import open_mart
from orderloom.sources.stages import write_stage
from orderloom.streaming.sheet_mart import read_current_sheet_orders
from tests.builders import frame, workbook, write_tables
from tests.comparison import assert_same_rows
from tests.worked_example import EXPECTED_MART, INPUT_TABLES


def run(spark, *args):
    return main([str(arg) for arg in args], spark)


def test_builds_report_and_export_from_workbooks(
    spark, example_tables, tmp_path, capsys
):
    headers = [aliases[-1] for aliases in schema.SHEET_HEADERS.values()]
    (tmp_path / "Orders.xlsx").write_bytes(
        workbook(headers, *(row[2:] for row in INPUT_TABLES["sheet_orders"]))
    )
    source_args = ("--tables", example_tables, "--workbooks", tmp_path / "Orders.xlsx")
    out_dir = tmp_path / "out"

    assert run(spark, "build", out_dir, *source_args, "--stage", "extract") == 0
    assert run(spark, "build", out_dir, "--resume") == 0
    assert run(spark, "backfill", out_dir, *source_args, "--year", 2006) == 0
    assert (
        run(
            spark,
            "report",
            out_dir / "mart",
            out_dir / "report",
            "--start",
            "2006-01-01",
        )
        == 0
    )
    assert "01/03/2006" in capsys.readouterr().out
    assert (
        run(
            spark,
            "export",
            out_dir / "mart",
            out_dir / "export",
            "--status",
            "Livré",
            "--single-file",
        )
        == 0
    )
    assert_same_rows(
        read_csv(spark, str(out_dir / "export"), schema.MART),
        [row for row in EXPECTED_MART if row[-1] == "Livré"],
    )


def test_builds_mart_from_csv_files(spark, tmp_path):
    write_stage(
        frame(spark, schema.RAW_STAGE, EXPECTED_MART), str(tmp_path / "raw"), "csv"
    )
    assert (
        run(
            spark,
            "transform",
            tmp_path / "raw",
            tmp_path / "staging",
            tmp_path / "rejects",
        )
        == 0
    )
    assert run(spark, "load", tmp_path / "staging", tmp_path / "mart") == 0
    assert_same_rows(
        open_mart(spark, str(tmp_path / "mart")).drop("order_year"), EXPECTED_MART
    )


def test_publishes_staging_to_each_output_format(spark, tmp_path):
    staging_path = tmp_path / "staging"
    mart_path = tmp_path / "mart"
    write_stage(frame(spark, schema.MART, EXPECTED_MART), str(staging_path))
    assert run(spark, "load", staging_path, mart_path, "--format", "csv") == 0
    assert run(spark, "publish", staging_path, tmp_path / "final") == 0
    assert (
        run(spark, "star", staging_path, tmp_path / "star", "--load-id", "first") == 0
    )
    assert_same_rows(
        read_csv(spark, str(tmp_path / "final"), schema.MART), EXPECTED_MART
    )
    write_stage(frame(spark, schema.MART, EXPECTED_MART[:1]), str(staging_path))
    assert run(spark, "release", staging_path, mart_path, tmp_path / "holding") == 1
    assert_same_rows(open_mart(spark, str(mart_path)), EXPECTED_MART)


def test_stream_processes_available_files(spark, example_tables, tmp_path):
    input_dir = write_tables(
        tmp_path / "inbox", {"sheet_orders": INPUT_TABLES["sheet_orders"]}
    )
    assert (
        run(
            spark,
            "stream",
            input_dir,
            tmp_path / "live",
            "--job",
            "sheet-into-mart",
            "--tables",
            example_tables,
        )
        == 0
    )
    assert_same_rows(
        read_current_sheet_orders(spark, str(tmp_path / "live")), EXPECTED_MART[:3]
    )


def test_runs_query_by_name(spark, example_tables, tmp_path):
    assert (
        run(
            spark,
            "query",
            "source_counts",
            example_tables,
            "--output",
            tmp_path / "out",
        )
        == 0
    )
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "out")),
        [("SQL_Server", 5, 5, 0), ("Excel_Orders", 8, 4, 4)],
    )


def test_lists_current_and_obsolete_folders(spark, tmp_path, capsys):
    for row_count in (1, 2):
        write_stage(spark.range(row_count), str(tmp_path))
    for options, row_count in [([], 2), (["--obsolete"], 1)]:
        assert run(spark, "folders", tmp_path, *options) == 0
        assert spark.read.parquet(capsys.readouterr().out.strip()).count() == row_count


def test_failed_job_logs_reason_and_exits_nonzero(spark, tmp_path, caplog):
    assert run(spark, "report", tmp_path / "mart", tmp_path / "report") == 1
    assert run(spark, "query", "nonsense", tmp_path) == 1
    assert "run the load job first" in caplog.text
    assert "kpi_summary" in caplog.text

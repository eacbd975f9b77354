"""Tests for CSV output and for reading externally produced CSV files. The malformed files are synthetic."""

import csv
import gzip
import io
from itertools import product
from pathlib import Path

import pytest

from orderloom import schema
from orderloom.errors import SourceUnavailable
from orderloom.plans.transform import read_staging, transform_files
from orderloom.sources import stage_files
from orderloom.sources.csv_tables import export_csv
from orderloom.sources.stages import get_current_folder, read_stage, write_stage
from tests import worked_example
from tests.builders import at, frame
from tests.comparison import assert_same_rows, stored, to_tuples

HEADER = "OrderID,CustomerID,CompanyName,EmployeeID,EmployeeName,OrderDate,ShippedDate,Source"

# All strings of up to four characters drawn from those that need special handling in CSV.
EDGE_CASE_TEXTS = [
    "".join(chars)
    for length in range(1, 5)
    for chars in product('",\\\r\n #é', repeat=length)
]
EDGE_CASE_TEXTS += [
    "\t",
    "\x00",
    "a\x00b",
    "\N{LINE SEPARATOR}",
    "\N{ZERO WIDTH NO-BREAK SPACE}x",
    '🌿"' * 50_000,
]


def read_csv_rows(folder):
    """Return the rows of each CSV file, parsed with Python's csv module, in file name order."""
    texts = (path.read_bytes().decode() for path in sorted(folder.glob("*.csv")))
    return [list(csv.reader(io.StringIO(text, newline=""))) for text in texts]


def parse_csv_records(spark, **contents):
    return stage_files.split_records(frame(spark, schema.TEXT_FILES, contents.items()))


def test_csv_stage_round_trip(spark, tmp_path):
    timestamps = (at("2024-03-10 02:30:00.000001"), at("0001-01-01"))
    rows = [
        (text, "007", "NA", None, text, *timestamps, text) for text in EDGE_CASE_TEXTS
    ]
    write_stage(frame(spark, schema.RAW_STAGE, [("stale",)]), str(tmp_path), "csv")
    write_stage(
        frame(spark, schema.RAW_STAGE, [*rows, ("",) * 5]), str(tmp_path), "csv"
    )
    assert_same_rows(
        read_stage(spark, str(tmp_path), schema.RAW_STAGE, "extract"),
        [*rows, (None,) * 8],
    )
    files = read_csv_rows(Path(get_current_folder(spark, str(tmp_path))))
    assert sorted(row[0] for file in files for row in file[1:]) == sorted(
        ["", *EDGE_CASE_TEXTS]
    )


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("single_file", [False, True])
def test_export_is_sorted_newest_first_across_files(spark, tmp_path, single_file):
    export_csv(
        frame(spark, schema.MART, worked_example.EXPECTED_MART[::-1]),
        str(tmp_path / "export"),
        single_file,
    )
    files = read_csv_rows(tmp_path / "export")
    assert (len(files) == 1) == single_file
    assert {",".join(file[0]) for file in files} == {f"{HEADER},Statut"}
    assert [row[0] for file in files for row in file[1:]] == [
        "",
        "7",
        "6",
        "4",
        "3",
        "1",
        "2",
    ]


def test_empty_export_includes_header(spark, tmp_path):
    export_csv(frame(spark, schema.MART, []), str(tmp_path / "export"))
    assert read_csv_rows(tmp_path / "export") == [[[*HEADER.split(","), "Statut"]]]


@pytest.mark.parametrize("quoting", [csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
def test_parsing_external_csv_preserves_values(spark, quoting):
    rows = [[text, "x", text, "x", "x", "x", "x", text] for text in EDGE_CASE_TEXTS]
    content = io.StringIO()
    csv.writer(content, quoting=quoting).writerows([HEADER.split(","), *rows])
    accepted_df = stage_files.get_accepted_records(
        parse_csv_records(spark, file=content.getvalue())
    )
    assert_same_rows(
        accepted_df,
        [("file", record_no, *row) for record_no, row in enumerate(rows, start=1)],
    )


def test_handles_missing_fields_extra_fields_and_empty_records(spark):
    records_df = parse_csv_records(
        spark,
        mixed=f'\r\n{HEADER}\n1,"NA", nan\r\n\n\r\n2,,,,,,,,\n \n""\n3,12" pan,a\rb\n4',
        foreign=f"{HEADER},Extra\n1,2\n",
        blank="",
    )
    assert_same_rows(
        stage_files.get_accepted_records(records_df).select(
            "record_no", "order_id", "customer_id", "company_name"
        ),
        [
            (1, "1", None, " nan"),
            (3, " ", None, None),
            (4, None, None, None),
            (5, "3", '12" pan', "a\rb"),
            (6, "4", None, None),
        ],
    )
    assert_same_rows(
        stage_files.get_rejected_records(records_df),
        [
            ("mixed", 2, "too_many_fields", "2,,,,,,,,"),
            ("foreign", 0, "foreign_header", f"{HEADER},Extra"),
            ("blank", 0, "foreign_header", None),
        ],
    )


@pytest.mark.usefixtures("as_if_large")
def test_split_read_of_large_files_matches_whole_file_read(spark, configure, tmp_path):
    body = io.StringIO()
    csv.writer(body).writerows([text, "plain", text[::-1]] for text in EDGE_CASE_TEXTS)
    stray_quotes = '1,12" pan\n2,12",x\n\n3,"two\n\nlines"\n4,"never closed\n5'
    (tmp_path / "ours.csv").write_bytes(
        f"{HEADER}\r\n\r\n{body.getvalue()}{stray_quotes}".encode("utf-8-sig")
    )
    (tmp_path / "foreign.csv").write_bytes(f"Commande\n{body.getvalue()}".encode())
    (tmp_path / "small.csv").write_text(f"{HEADER}\n1\n")

    whole_file_df = stage_files.read_records(spark, str(tmp_path))
    configure("spark.sql.files.maxPartitionBytes", 20_000)
    split_df = stage_files.read_records(spark, str(tmp_path), whole_file_bytes=1_000)
    assert_same_rows(split_df.drop("fields"), whole_file_df.drop("fields"))
    assert (
        stage_files.get_accepted_records(split_df).count() == len(EDGE_CASE_TEXTS) + 6
    )


def test_read_records_raises_on_incomplete_or_parquet_stage(spark, tmp_path):
    (tmp_path / "rows").mkdir()
    with pytest.raises(SourceUnavailable, match="half written"):
        stage_files.read_records(spark, str(tmp_path))
    write_stage(frame(spark, schema.RAW_STAGE, []), str(tmp_path))
    with pytest.raises(SourceUnavailable, match="not stored as CSV"):
        stage_files.read_records(spark, str(tmp_path))


def test_transform_accounts_for_every_record(spark, tmp_path):
    raw_dir = tmp_path / "raw"
    staging_path = str(tmp_path / "staging")
    rejects_path = str(tmp_path / "rejects")
    with pytest.raises(SourceUnavailable, match="run the extract job"):
        transform_files(spark, str(raw_dir), staging_path, rejects_path)
    raw_dir.mkdir()
    (raw_dir / "ours.csv").write_text(
        f"{HEADER}\n007,C,,12.0, ,3/7/2024,soon\n8,C,Name,1,Ana,never,2024-01-01,S\n"
    )
    (raw_dir / "a+b 5%.csv").write_text("Commande,Acheteur\n1,2\n")

    for _ in range(2):
        report = transform_files(spark, str(raw_dir), staging_path, rejects_path)
    assert (report.rows_in, report.rows_dropped, report.rows_kept) == (2, 1, 1)
    expected = (
        "007",
        "C",
        "Client Inconnu",
        "12.0",
        " ",
        at("2024-03-07"),
        None,
        None,
        "Non Livré",
    )
    assert to_tuples(read_staging(spark, staging_path)) == [expected]
    assert to_tuples(stored(spark, rejects_path)) == [
        ("a+b 5%.csv", 0, "foreign_header", "Commande,Acheteur")
    ]


def test_files_are_read_or_rejected_across_naming_patterns(spark, tmp_path):
    content = f"{HEADER}\n1\n".encode()
    (tmp_path / "north").mkdir()
    files = dict.fromkeys(
        ["a.csv", "north/a.csv", "_b.csv", "c.txt", "~$a.csv"], content
    )
    for name, data in (
        files | {"d.csv.gz": gzip.compress(content), "e.csv": b"", "_SUCCESS": b""}
    ).items():
        (tmp_path / name).write_bytes(data)
    records_df = stage_files.read_records(spark, str(tmp_path))
    expected_files = ["a.csv", "north/a.csv", "c.txt", "d.csv.gz"]
    assert_same_rows(
        stage_files.get_accepted_records(records_df).select("file_name"),
        zip(expected_files),
    )
    rejected_df = stage_files.get_rejected_records(records_df).select(
        "file_name", "reason"
    )
    assert_same_rows(
        rejected_df, [("_b.csv", "hidden_name"), ("e.csv", "foreign_header")]
    )


@pytest.mark.parametrize("whole_file_bytes", [0, stage_files.WHOLE_FILE_BYTES])
def test_line_endings_and_stray_quotes_parse_identically_at_any_file_size(
    spark, tmp_path, whole_file_bytes
):
    malformed_lines = [
        '1,"never meant to open',
        *map(str, range(stage_files.MAX_RECORD_LINES - 1)),
        '2,12" pan',
    ]
    (tmp_path / "stray.csv").write_text(
        "\r\n".join([HEADER, *malformed_lines, "after"])
    )
    (tmp_path / "lone.csv").write_text(f"{HEADER}\nS\r")
    (tmp_path / "marked.csv").write_text(f"{HEADER}\nM\r", encoding="utf-8-sig")
    (tmp_path / "ended.csv").write_text(f"{HEADER}\nE\r\n")
    records_df = stage_files.read_records(spark, str(tmp_path), whole_file_bytes)
    assert_same_rows(
        stage_files.get_accepted_records(records_df).select("order_id"),
        zip(["after", "S\r", "M\r", "E"]),
    )
    expected_rejects = [
        ("stray.csv", 1, "unclosed_quote", line) for line in malformed_lines
    ]
    assert_same_rows(stage_files.get_rejected_records(records_df), expected_rejects)


@pytest.mark.parametrize("whole_file_bytes", [0, stage_files.WHOLE_FILE_BYTES])
def test_properly_quoted_multiline_record_has_no_line_limit(
    spark, tmp_path, whole_file_bytes
):
    name = '"Loom", Ltd\r\n\n' * stage_files.MAX_RECORD_LINES
    quoted = '"' + name.replace('"', '""') + '"'
    valid_record = f'1,12" pan,{quoted},7,"A\nB",2024-01-01,,"S"'
    extra_field_record = f"2,,{quoted},,,,,,ninth"
    (tmp_path / "long.csv").write_text(
        "\r\n".join([HEADER, valid_record, extra_field_record, f"3,,{quoted}"])
    )
    records_df = stage_files.read_records(spark, str(tmp_path), whole_file_bytes)
    accepted_df = stage_files.get_accepted_records(records_df).select(
        "record_no", "company_name", "source"
    )
    assert_same_rows(accepted_df, [(1, name, "S"), (3, name, None)])
    assert_same_rows(
        stage_files.get_rejected_records(records_df),
        [("long.csv", 2, "too_many_fields", extra_field_record)],
    )
    assert to_tuples(stage_files.audit_files(records_df)) == [
        ("long.csv", True, 1, 2, 1, 1)
    ]


def test_audit_ignores_byte_order_mark_like_transform(spark):
    records_df = parse_csv_records(
        spark, marked=f"\N{BYTE ORDER MARK}{HEADER}\n1,,,,,2024-01-01"
    )
    assert to_tuples(stage_files.audit_files(records_df)) == [
        ("marked", True, 0, 1, 1, 0)
    ]


def test_transform_raises_on_empty_folder_and_preserves_staging(spark, tmp_path):
    staging_path = str(tmp_path / "staging")
    write_stage(frame(spark, schema.MART, worked_example.EXPECTED_MART), staging_path)
    (tmp_path / "raw").mkdir()
    (tmp_path / "raw" / "_SUCCESS").touch()
    with pytest.raises(SourceUnavailable, match="run the extract job"):
        transform_files(
            spark, str(tmp_path / "raw"), staging_path, str(tmp_path / "rejects")
        )
    assert_same_rows(read_staging(spark, staging_path), worked_example.EXPECTED_MART)

"""Tests for decoding, validating and conforming XLSX files. The corrupt files are synthetic."""

import html
import io
import re
import zipfile
from datetime import datetime, timedelta

from orderloom import schema
from orderloom.sources import queries, workbooks
from orderloom.sources.xlsx import read_first_sheet
from tests.builders import frame, build_raw_workbook, workbook
from tests.comparison import assert_same_rows, run_sql, stored, to_tuples


def read_single_row(cells, **options):
    return read_first_sheet(build_raw_workbook(f'<row r="1">{cells}</row>', **options))[
        1
    ]


def decode_contents(spark, **contents):
    files_df = frame(
        spark,
        schema.WORKBOOK_FILES,
        [(name, None, content) for name, content in contents.items()],
    )
    return workbooks.decode_workbooks(files_df, with_cells=True)


def test_preserves_text_across_cell_types():
    shared_strings = [
        "<t> padded </t>",
        "<r><rPr><b/></rPr><t>two </t></r><r><t>runs</t></r><rPh><t>guide</t></rPh>",
    ]
    cells = (
        '<c t="s"><v>0</v></c><c t="s"><v>1</v></c><c t="inlineStr"><is><t>a_x000D_\n&amp;_x005F_x0041_</t></is></c>'
        '<c t="str"><f>A1</f><v>N/A</v></c><c t="e"><f>1/0</f><v>#DIV/0!</v></c><c><v>1.50</v></c>'
    )
    assert read_single_row(cells, shared=shared_strings) == [
        " padded ",
        "two runs",
        "a\r\n&_x0041_",
        "N/A",
        "#DIV/0!",
        "1.50",
    ]


def test_converts_only_date_formatted_numbers_to_timestamps():
    date_formats = [14, 22, r"dd/mm/yyyy\ hh:mm", "[$-40C]mmmm"]
    non_date_formats = [2, 49, "General", '0.00 "days"', "[Red]0.0E+00", r"0\h_)"]
    cells = "".join(f'<c s="{style}"><v>45358.5</v></c>' for style in range(1, 11))
    assert (
        read_single_row(cells, formats=date_formats + non_date_formats)
        == ["2024-03-07 12:00:00"] * 4 + ["45358.5"] * 6
    )


def test_serial_dates_use_workbook_date_system_and_round_to_nearest_second():
    cells = "".join(
        f'<c s="1"><v>{serial}</v></c>'
        for serial in ("1", "61", "45358.99999999", "4.5358E4", "1e99")
    )
    assert read_single_row(cells, formats=[14]) == [
        "1900-01-01 00:00:00",
        "1900-03-01 00:00:00",
        "2024-03-08 00:00:00",
        "2024-03-07 00:00:00",
        "1e99",
    ]
    assert read_single_row(cells, formats=[14], from_1904=True)[:2] == [
        "1904-01-02 00:00:00",
        "1904-03-02 00:00:00",
    ]


def test_preserves_cell_positions_in_sparse_sheets(spark):
    sheet_xml = (
        '<row r="1"><c r="B1"><v>7</v></c></row><row r="3"><c r="A3" s="0"/><c r="B3"><v></v></c></row>'
        '<row r="5"><c r="B5"><v>1</v></c><c><v>2</v></c><c r="AA5"><v>3</v></c></row><row><c><v>4</v></c></row>'
    )
    cells_df = workbooks.get_workbook_cells(
        decode_contents(spark, book=build_raw_workbook(sheet_xml))
    ).drop("file_name")
    assert_same_rows(
        cells_df,
        [(5, 2, "7", "1"), (5, 3, None, "2"), (5, 27, None, "3"), (6, 1, None, "4")],
    )


def test_validation_assigns_first_matching_verdict_to_each_file(spark):
    valid_workbook = workbook(
        ["Customer", None, "OrderID"], ["A", None, "1"], [], [None, " "]
    )
    decoded_df = decode_contents(
        spark,
        good=valid_workbook,
        headers_only=workbook(["Order ID", "CustomerID"]),
        misnamed=workbook(["customer id", "Order ID "], ["A", "1"]),
        no_order=workbook(["Customer ID"]),
        blank=workbook(),
        late_headers=workbook([], ["Order ID", "Customer"]),
        cut_off=valid_workbook[:-40],
        bad_row=build_raw_workbook(f'<row r="{2**70}"><c><v>1</v></c></row>'),
        bad_markup=build_raw_workbook(
            '<row r="1"><c><v>1</v></c></row><row r="2"><c><v>1</v></c></row><row>'
        ),
    )
    assert_same_rows(
        workbooks.get_validation_results(decoded_df).select(
            "file_name", "verdict", "headers", "data_rows"
        ),
        [
            ("good", "accepted", "Customer|OrderID", 2),
            ("headers_only", "accepted", "Order ID|CustomerID", 0),
            ("misnamed", "no_customer_column", "customer id|Order ID ", 1),
            ("no_order", "no_order_id_column", "Customer ID", 0),
            ("blank", "no_customer_column", "", 0),
            ("late_headers", "no_customer_column", "", 1),
            ("cut_off", "unreadable", None, None),
            ("bad_row", "unreadable", None, None),
            ("bad_markup", "unreadable", None, None),
        ],
    )
    assert {
        name for name, *_ in to_tuples(workbooks.get_workbook_cells(decoded_df))
    } == {"good", "misnamed", "late_headers"}
    assert {
        name for name, *_ in to_tuples(workbooks.get_workbook_orders(decoded_df))
    } == {"good"}


def test_coalesces_columns_across_header_aliases(spark):
    content = workbook(
        [
            "Customer",
            "Name",
            "Order ID",
            "Customer ID",
            "Order ID",
            "CompanyName_Backup",
        ],
        ["by name", "ignored", "1", "N/A", "2", "Dock 4"],
        ["by name", None, None, None, " "],
        [None, "only an ignored cell"],
    )
    assert_same_rows(
        workbooks.get_workbook_orders(decode_contents(spark, book=content)).select(
            "row_no", "order_id", "customer_id", "ship_name"
        ),
        [(2, "1", "N/A", "Dock 4"), (3, " ", "by name", None), (4, None, None, None)],
    )


def test_reads_directory_and_reports_rejected_files(spark, tmp_path):
    input_dir = tmp_path / "books"
    input_dir.mkdir()
    rows = [[str(i), f" é\r\n<{i}>"] for i in range(12_000)]
    (input_dir / "big 100%.XLSX").write_bytes(workbook(["OrderID", "Customer"], *rows))
    (input_dir / "foreign.xlsx").write_bytes(workbook(["Client", "Commande"]))
    (input_dir / "~$big.xlsx").write_bytes(b"lock")
    (input_dir / "notes.txt").write_text("not a workbook")

    orders_df = workbooks.read_workbooks(
        spark, str(input_dir), str(tmp_path / "rejects")
    )
    expected = [
        ("big 100%.XLSX", row_no, *row) for row_no, row in enumerate(rows, start=2)
    ]
    assert_same_rows(
        orders_df.select("file_name", "row_no", "order_id", "customer_id"), expected
    )
    rejects_df = stored(spark, tmp_path / "rejects").select(
        "file_name", "verdict", "headers"
    )
    expected = [
        ("foreign.xlsx", "no_customer_column", "Client|Commande"),
        ("notes.txt", "unreadable", None),
    ]
    assert_same_rows(rejects_df, expected)


def test_loaded_and_rejected_files_are_identified_by_relative_path(spark, tmp_path):
    input_dir = tmp_path / "in box"
    visible_files = ["a.xlsx", "~c.xlsx", "north/a.xlsx", "south/a.xlsx"]
    hidden_files = ["_b.xlsx", ".d.xlsx", "_old/a.xlsx"]
    for name in visible_files + hidden_files:
        (input_dir / name).parent.mkdir(parents=True, exist_ok=True)
        (input_dir / name).write_bytes(workbook(["OrderID", "Customer"], ["1", "A"]))
    (input_dir / "empty.xlsx").touch()
    (input_dir / "_SUCCESS").touch()

    orders_df = workbooks.read_workbooks(
        spark, str(input_dir), str(tmp_path / "rejects")
    )
    assert_same_rows(orders_df.select("file_name"), zip(visible_files))
    rejects_df = stored(spark, tmp_path / "rejects").select("file_name", "verdict")
    assert_same_rows(
        rejects_df, [(name, "unreadable") for name in [*hidden_files, "empty.xlsx"]]
    )


def scrape_cells(content):
    """Extract cells with regexes as a reference implementation. Relies on the sample workbooks' XML layout."""
    archive = zipfile.ZipFile(io.BytesIO(content))
    parts = {
        name.removeprefix("xl/"): archive.read(name).decode()
        for name in archive.namelist()
    }

    def extract_text(xml):
        return html.unescape("".join(re.findall("<[tv](?: [^>]*)?>([^<]*)<", xml)))

    shared_strings = [
        extract_text(item)
        for item in parts.get("sharedStrings.xml", "").split("<si>")[1:]
    ]
    relationship_id = re.search('r:id="(.*?)"', parts["workbook.xml"])[1]
    sheet_xml = parts[
        re.search(
            f'Id="{relationship_id}"[^>]*Target="(?:/xl/)?(.*?)"',
            parts["_rels/workbook.xml.rels"],
        )[1]
    ]
    epoch = (
        datetime(1904, 1, 1)
        if 'date1904="1"' in parts["workbook.xml"]
        else datetime(1899, 12, 30)
    )
    for col_letter, row_no, attrs, body in re.findall(
        r'<c r="([A-Z])(\d+)"([^>/]*)>(.*?)</c>', sheet_xml, re.DOTALL
    ):
        value = (
            shared_strings[int(extract_text(body))]
            if 't="s"' in attrs
            else extract_text(body)
        )
        if re.fullmatch(' s="[123]"', attrs):
            value = str(epoch + timedelta(seconds=int(float(value) * 86400 + 0.5)))
        if value:
            yield (int(row_no), ord(col_letter) - ord("A") + 1), value


def test_sample_workbooks_match_reference_implementation(spark, medium_tables):
    expected_cells = []
    expected_verdicts = []
    expected_orders = []
    for name, content in to_tuples(
        run_sql("SELECT file_name, content FROM workbook_files", medium_tables)
    ):
        if not zipfile.is_zipfile(io.BytesIO(content)):
            expected_verdicts.append((name, "unreadable", None, None))
            continue
        cells = dict(scrape_cells(content))
        headers = {col: value for (row, col), value in cells.items() if row == 1}
        row_numbers = {row for row, _ in cells} - {1}
        expected_cells += [
            (name, row, col, headers.get(col), value)
            for (row, col), value in cells.items()
            if row > 1
        ]
        candidate_cols = [
            [col for alias in aliases for col in headers if headers[col] == alias]
            for aliases in schema.SHEET_HEADERS.values()
        ]
        verdict = (
            "no_customer_column"
            if not candidate_cols[1]
            else "accepted" if candidate_cols[0] else "no_order_id_column"
        )
        expected_verdicts.append(
            (name, verdict, "|".join(headers.values()), len(row_numbers))
        )
        for row in row_numbers if verdict == "accepted" else ():
            expected_orders.append(
                (
                    name,
                    row,
                    *(
                        next(filter(None, (cells.get((row, c)) for c in cols)), None)
                        for cols in candidate_cols
                    ),
                )
            )

    assert_same_rows(queries.read_workbook_cells(spark, medium_tables), expected_cells)
    assert_same_rows(
        queries.validate_workbooks(spark, medium_tables), expected_verdicts
    )
    assert_same_rows(
        queries.conform_workbook_rows(spark, medium_tables), expected_orders
    )

"""Helpers for building small tables and XLSX files from Python values."""

import io
import zipfile
from collections.abc import Iterable, Mapping, Sequence
from datetime import datetime
from pathlib import Path
from xml.sax.saxutils import escape, quoteattr

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from orderloom.sources.tables import TABLE_SCHEMAS, table_path

at = datetime.fromisoformat

_SPREADSHEET_XMLNS = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
_PACKAGE_XMLNS = 'xmlns="http://schemas.openxmlformats.org/package/2006/relationships"'
_RELATIONSHIPS_URI = (
    "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
)


def build_arrow_table(schema: StructType, rows: Iterable[Sequence]) -> pa.Table:
    """Build an Arrow table from rows in schema column order; missing trailing values become null."""
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row)) for row in rows], to_arrow_schema(schema)
    )


def frame(
    spark: SparkSession, schema: StructType | str, rows: Iterable[Sequence]
) -> DataFrame:
    """Build a DataFrame from rows in schema column order; missing trailing values become null."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(build_arrow_table(schema, rows), schema)


def write_tables(data_dir: Path, tables: Mapping[str, Iterable[Sequence]]) -> str:
    """Write each named input table to `data_dir` as Parquet and return the directory path."""
    data_dir.mkdir(exist_ok=True)
    for name, rows in tables.items():
        pq.write_table(
            build_arrow_table(TABLE_SCHEMAS[name], rows),
            table_path(str(data_dir), name),
        )
    return str(data_dir)


def workbook(*rows: Sequence[str | None]) -> bytes:
    """Build an XLSX file with inline string cells, omitting cells whose value is None."""

    def render_cells(row_number: int, values: Sequence[str | None]) -> str:
        return "".join(
            f'<c r="{chr(ord("A") + column_index)}{row_number}" t="inlineStr"><is><t>{escape(value, {"\r": "&#13;"})}</t></is></c>'
            for column_index, value in enumerate(values)
            if value is not None
        )

    return build_raw_workbook(
        "".join(
            f'<row r="{row_number}">{render_cells(row_number, values)}</row>'
            for row_number, values in enumerate(rows, start=1)
        )
    )


def build_raw_workbook(
    sheet_xml: str,
    shared: Sequence[str] = (),
    formats: Sequence[int | str] = (),
    from_1904: bool = False,
) -> bytes:
    """Build an XLSX file with `sheet_xml` as its first worksheet, stored after the second in the archive.

    Cell style n uses the nth entry of `formats`, which is either a built-in ID or a custom format code.
    """

    def render_relationships(*targets: tuple[str, str]) -> str:
        entries = (
            f'<Relationship Id="link{index}" Type="{_RELATIONSHIPS_URI}/{rel_type}" Target="{target}"/>'
            for index, (rel_type, target) in enumerate(targets)
        )
        return f"<Relationships {_PACKAGE_XMLNS}>{''.join(entries)}</Relationships>"

    format_ids = [
        200 + index if isinstance(fmt, str) else fmt
        for index, fmt in enumerate(formats)
    ]
    custom_formats = "".join(
        f'<numFmt numFmtId="{format_id}" formatCode={quoteattr(fmt)}/>'
        for format_id, fmt in zip(format_ids, formats)
        if format_id != fmt
    )
    styles = "".join(f'<xf numFmtId="{format_id}"/>' for format_id in [0, *format_ids])
    parts = {
        "_rels/.rels": render_relationships(("officeDocument", "xl/workbook.xml")),
        "xl/_rels/workbook.xml.rels": render_relationships(
            ("worksheet", "worksheets/sheet1.xml"),
            ("worksheet", "/xl/worksheets/sheet2.xml"),
            ("styles", "styles.xml"),
            ("sharedStrings", "sharedStrings.xml"),
        ),
        "xl/workbook.xml": f'<workbook {_SPREADSHEET_XMLNS} xmlns:r="{_RELATIONSHIPS_URI}"><workbookPr date1904="{int(from_1904)}"/><sheets>'
        '<sheet name="Orders" sheetId="2" r:id="link1"/><sheet name="Notes" sheetId="1" r:id="link0"/>'
        "</sheets></workbook>",
        "xl/worksheets/sheet1.xml": f"<worksheet {_SPREADSHEET_XMLNS}><sheetData><row><c><v>9</v></c></row></sheetData></worksheet>",
        "xl/worksheets/sheet2.xml": f"<worksheet {_SPREADSHEET_XMLNS}><sheetData>{sheet_xml}</sheetData></worksheet>",
        "xl/styles.xml": f"<styleSheet {_SPREADSHEET_XMLNS}><numFmts>{custom_formats}</numFmts><cellXfs>{styles}</cellXfs></styleSheet>",
        "xl/sharedStrings.xml": f"<sst {_SPREADSHEET_XMLNS}>{''.join(f'<si>{item}</si>' for item in shared)}</sst>",
    }
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for path, markup in parts.items():
            archive.writestr(path, markup)
    return buffer.getvalue()

"""Read cell values from the first worksheet of an XLSX file (ECMA-376).

Spark has no built-in XLSX reader, so this step runs in Python on executors. It only
extracts cell values; cleaning is done by Spark expressions.
"""

import io
import posixpath
import re
import zipfile
from collections.abc import Iterator
from datetime import datetime, timedelta
from xml.etree import ElementTree

# IDs of the built-in ECMA-376 date and time number formats.
DATE_FORMAT_IDS = frozenset(
    [*range(14, 23), *range(27, 37), *range(45, 48), *range(50, 59), *range(71, 82)]
)

# Parts of a format code that are not placeholders: quoted, escaped, padding, colour or locale.
_FORMAT_LITERALS = re.compile(r'"[^"]*"|[\\_*].|\[[^\]]*\]')
_DATE_PLACEHOLDER = re.compile("[dmyhs]", re.IGNORECASE)
_ESCAPED_CHARACTER = re.compile("_x(00[01][0-9A-F]|005F)_")
_CELL_ADDRESS = re.compile("([A-Z]{1,3})[0-9]+")


def read_first_sheet(content: bytes) -> dict[int, list[str | None]]:
    """Return cell values by row number, starting at column A. Empty cells are None; empty rows are omitted."""
    with zipfile.ZipFile(io.BytesIO(content)) as archive:
        workbook_path = _read_relationships(archive, "")["officeDocument"]
        workbook = ElementTree.fromstring(archive.read(workbook_path))
        part_paths = _read_relationships(archive, workbook_path)
        first_sheet = workbook.find("{*}sheets/{*}sheet")
        sheet_path = part_paths[
            next(value for key, value in first_sheet.items() if key.endswith("}id"))
        ]
        from_1904 = any(
            props.get("date1904") in ("1", "true")
            for props in workbook.iterfind("{*}workbookPr")
        )
        shared_strings = [
            _extract_text(item)
            for item in _iter_elements(archive, part_paths.get("sharedStrings"), "si")
        ]
        date_styles = _read_date_styles(archive, part_paths.get("styles"))

        def parse_cell_value(cell: ElementTree.Element) -> str | None:
            cell_type = cell.get("t", "n")
            raw_value = next(
                (child.text for child in cell if _local_name(child) == "v"), None
            )
            if cell_type == "inlineStr":
                return "".join(
                    _extract_text(child) for child in cell if _local_name(child) == "is"
                )
            if raw_value and cell_type == "s":
                return shared_strings[int(raw_value)]
            if raw_value and cell_type == "n" and int(cell.get("s", 0)) in date_styles:
                return _serial_to_timestamp(raw_value, from_1904)
            return raw_value

        rows, row_no = {}, 0
        for row in _iter_elements(archive, sheet_path, "row"):
            row_no, col_no, values = int(row.get("r", row_no + 1)), 0, {}
            if not 0 < row_no < 2**32:
                raise ValueError(f"there is no row {row_no}")
            for cell in (child for child in row if _local_name(child) == "c"):
                col_no = _column_number(cell.get("r")) if cell.get("r") else col_no + 1
                if value := parse_cell_value(cell):
                    values[col_no] = value
            if values:
                rows[row_no] = [
                    values.get(index) for index in range(1, max(values) + 1)
                ]
        return rows


def _local_name(element: ElementTree.Element) -> str:
    return element.tag.rpartition("}")[2]


def _iter_elements(
    archive: zipfile.ZipFile, path: str | None, name: str
) -> Iterator[ElementTree.Element]:
    """Yield the XML elements with local name `name`, clearing each after use to limit memory usage."""
    if path is not None:
        for _, element in ElementTree.iterparse(archive.open(path)):
            if _local_name(element) == name:
                yield element
                element.clear()


def _read_relationships(archive: zipfile.ZipFile, path: str) -> dict[str, str]:
    """Map the relationship IDs and types of the part at `path` to target paths that exist in the archive."""
    folder, name = posixpath.split(path)
    archive_paths = set(archive.namelist())
    part_paths = {}
    for relationship in _iter_elements(
        archive, posixpath.join(folder, "_rels", f"{name}.rels"), "Relationship"
    ):
        target = posixpath.normpath(
            posixpath.join(folder, relationship.get("Target"))
        ).lstrip("/")
        if target in archive_paths:
            part_paths[relationship.get("Id")] = part_paths[
                relationship.get("Type").rpartition("/")[2]
            ] = target
    return part_paths


def _extract_text(item: ElementTree.Element) -> str:
    """Concatenate a string item's plain text and rich text runs, excluding phonetic guides."""
    nodes = (
        node
        for child in item
        for node in (child if _local_name(child) == "r" else [child])
    )
    text = "".join(node.text or "" for node in nodes if _local_name(node) == "t")
    return _ESCAPED_CHARACTER.sub(lambda match: chr(int(match[1], 16)), text)


def _read_date_styles(archive: zipfile.ZipFile, path: str | None) -> set[int]:
    if path is None:
        return set()
    styles = ElementTree.fromstring(archive.read(path))
    is_date_format = dict.fromkeys(DATE_FORMAT_IDS, True)
    for custom_format in styles.iterfind("{*}numFmts/{*}numFmt"):
        placeholders = _FORMAT_LITERALS.sub("", custom_format.get("formatCode", ""))
        is_date_format[int(custom_format.get("numFmtId"))] = bool(
            _DATE_PLACEHOLDER.search(placeholders)
        )
    format_ids = (
        int(style.get("numFmtId", 0)) for style in styles.iterfind("{*}cellXfs/{*}xf")
    )
    return {
        index
        for index, format_id in enumerate(format_ids)
        if is_date_format.get(format_id)
    }


def _serial_to_timestamp(serial: str, from_1904: bool) -> str:
    try:
        days = float(serial)
        # Excel's 1900 date system wrongly treats 1900 as a leap year, with 29 February as serial 60.
        epoch = (
            datetime(1904, 1, 1)
            if from_1904
            else datetime(1899, 12, 31 if 0 <= days < 60 else 30)
        )
        return (epoch + timedelta(days=days, milliseconds=500)).isoformat(
            " ", "seconds"
        )
    except (ValueError, OverflowError):
        return serial


def _column_number(address: str) -> int:
    number = 0
    for letter in _CELL_ADDRESS.fullmatch(address)[1]:
        number = number * 26 + ord(letter) - ord("A") + 1
    return number

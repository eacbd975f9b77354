"""Validate and decode a single workbook. Headers are resolved once per file, in the task that decodes it."""

from collections.abc import Iterator, Mapping, Sequence

from orderloom.sources.xlsx import read_first_sheet

ACCEPTED = "accepted"


def iter_decoded_rows(
    file: dict, aliases: Mapping[str, Sequence[str]], with_cells: bool
) -> Iterator[dict]:
    """Yield the file's summary, then its rows. Each column takes the first non-empty cell among its `aliases`."""
    content = file.pop("content")
    try:
        sheet = {} if file["error"] else read_first_sheet(content)
    except MemoryError:
        raise
    except Exception as exc:
        # Corrupt archives and malformed XML raise many exception types; all of them mean the file is unreadable.
        file["error"] = f"{type(exc).__name__}: {exc}"
    if file["error"]:
        yield {**file, "verdict": "unreadable"}
        return

    headers = sheet.pop(1, [])
    column_indices = {
        name: [
            index
            for alias in column_aliases
            for index, header in enumerate(headers)
            if header == alias
        ]
        for name, column_aliases in aliases.items()
    }
    verdict = _validate_headers(column_indices)
    yield {**file, "verdict": verdict, "header_row": headers, "data_rows": len(sheet)}
    if verdict == ACCEPTED or with_cells:
        reversed_candidates = [
            (name, index)
            for name, indices in column_indices.items()
            for index in reversed(indices)
        ]
        for row_no, cells in sheet.items():
            row = {
                name: cells[index]
                for name, index in reversed_candidates
                if index < len(cells) and cells[index]
            }
            row.update(file_name=file["file_name"], verdict=verdict, row_no=row_no)
            yield row | {"header_row": headers, "cells": cells} if with_cells else row


def _validate_headers(column_indices: Mapping[str, list[int]]) -> str:
    if not column_indices["customer_id"]:
        return "no_customer_column"
    return ACCEPTED if column_indices["order_id"] else "no_order_id_column"

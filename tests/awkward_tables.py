"""Input tables made up almost entirely of edge cases, skewed so that one hot key has a third of the rows.

All names, IDs and corrupt files are synthetic test data.
"""

import csv
import io
from datetime import date, timedelta
from random import Random

from orderloom.sources.stage_files import HEADER
from tests.builders import at, workbook

NO_BREAK_SPACE = "\N{NO-BREAK SPACE}"

NAMES = [
    None,
    "",
    " ",
    "NA",
    "Client Inconnu",
    "Alpha Foods",
    "alpha foods ",
    "Alpha Fods",
    'Bêta, "Fils"',
    "Be\N{COMBINING CIRCUMFLEX ACCENT}ta",
    "Line\nbreak",
    "Carriage\r\nreturn",
    "Back\\slash\\",
    "#hash",
    "ｚ",
    "🌿",
]
CUSTOMER_IDS = [
    "HOT",
    " HOT",
    "HOT.0",
    "hot",
    "007",
    "7",
    "NA",
    "",
    ".0",
    "A.0B",
    "AB",
    "C",
    "D",
    "E",
    "F",
    "é",
    "IDLE",
]
EMPLOYEES = [
    (1, "Ana", "Roy", None),
    (2, "Luc", None, 1),
    (3, "", " Paz", 2),
    (4, "Ana", "Roy", 99),
    (5, "Eve", "Kim", 5),
    (6, "Max", "Ito", 7),
    (7, "Ida", "Fox", 8),
    (8, "Sam", "Lee", 6),
    (9, "Zoe", "Ng", 8),
    (10, "Tom", "Wu", 9),
    (-1, None, None, 3),
]
TIMESTAMPS = [
    None,
    at("1969-12-31 23:59:59.500"),
    at("2021-03-14 23:59:59.997"),
    at("2021-03-15"),
    at("2022-01-01"),
    at("2023-11-05 01:30"),
    at("2024-02-29 23:59:59.997"),
    at("2024-03-10 01:55"),
    at("2024-03-10 02:05"),
    at("2024-03-10 02:15:00.000001"),
    at("2024-12-31 23:59:59.999999"),
    at("2025-06-30 23:00"),
    at("2025-07-01"),
]
ID_CELLS = [
    None,
    "",
    " ",
    "N/A",
    " N/A",
    "nan",
    "1",
    "1.0",
    "1.00",
    "10",
    "10.05",
    "105",
    "001",
    "-3.0",
    "+4.00",
    "X.0.0",
    f"\t2.0{NO_BREAK_SPACE}",
    "5000000001.0",
    "..00",
]
DATE_CELLS = [
    None,
    "",
    "pending",
    "45331",
    "2024",
    "27/11/2024",
    "2024-02-30",
    "9999-12-31",
    "1677-12-31",
    "2024-3-7",
    "2024-03-07 24:00:00",
    "2024-03-07T14:05:00Z",
    "2024-03-07\n",
    f"{NO_BREAK_SPACE}3/7/2024",
    "12/31/2261",
    "2024-03-10 02:30:00",
    "2024-03-10T02:30:00.25",
    "1678-01-01",
    "2024-12-31",
    "2025-01-01",
    "02/29/2024",
]
ARRIVAL_TIMES = [
    at("2024-12-31 23:59:59"),
    at("2025-01-01"),
    at("2025-06-30 12:00"),
    at("2025-07-01"),
    at("2025-11-02 01:30"),
]
FILTERS = [
    (None, None, None),
    (None, None, "Non Livré"),
    (date(2024, 3, 10), date(2024, 3, 10), "Tous"),
    (date(2025, 1, 1), date(2021, 1, 1), None),
    (None, date(1969, 12, 31), "Tous"),
    (date(2022, 1, 1), None, "Livré"),
    (date(1600, 1, 1), date(9999, 12, 31), "Tous"),
    (None, None, "livré"),
    (date(2300, 1, 1), None, None),
]


def generate_edge_case_rows(seed: int = 1) -> dict[str, list[tuple]]:
    """Generate rows for every input table, keyed by table name."""
    rng = Random(seed)
    choice = rng.choice

    def skewed_choice(hot_value: object, other_values: list) -> object:
        return hot_value if rng.random() < 1 / 3 else choice(other_values)

    def make_order() -> tuple:
        customer_id = skewed_choice("HOT", [None, "GONE", *CUSTOMER_IDS[:-1]])
        return (
            customer_id,
            skewed_choice(1, [None, 99, *(row[0] for row in EMPLOYEES)]),
            choice(TIMESTAMPS),
            skewed_choice(None, TIMESTAMPS),
        )

    def make_sheet_cells() -> tuple:
        order_id = skewed_choice("777.0", [*ID_CELLS, *map(str, range(180, 230))])
        customer = skewed_choice("HOT", [*ID_CELLS[:6], *CUSTOMER_IDS, *NAMES])
        employee = choice([*ID_CELLS, "ANA ROY", "eve kim"])
        return (
            order_id,
            customer,
            employee,
            choice(DATE_CELLS),
            choice(DATE_CELLS),
            choice(NAMES),
        )

    def make_change_event(change_id: int) -> tuple:
        operation = choice(["insert", "insert", "update", "delete"])
        customer_id, employee_id, order_date, shipped_date = (
            (None,) * 4 if operation == "delete" else make_order()
        )
        changed_at = at("2025-02-23 02:30") + timedelta(
            days=7 * rng.randrange(40), microseconds=choice([0, 0, 1])
        )
        order_id = skewed_choice(3, [*range(190, 215)])
        return (
            order_id,
            customer_id,
            employee_id,
            order_date,
            choice([None, shipped_date]),
            change_id,
            changed_at,
            choice(ARRIVAL_TIMES),
            operation,
        )

    def make_staged_order() -> tuple:
        customer_id, employee_id, *dates = make_order()
        chain_index = rng.randrange(40)
        customer_id, customer_name = choice(
            [
                (customer_id, skewed_choice("Alpha Foods", NAMES)),
                (f"K{chain_index}", f"Firm {chain_index + choice([0, 1])}"),
            ]
        )
        employee_name = choice([None, "", "Ana Roy", "ana roy", "Non Assigné"])
        order_id = choice(ID_CELLS)
        source = choice(["SQL_Server", "Excel_Orders"])
        return (
            order_id,
            customer_id,
            customer_name,
            f"{employee_id}.0",
            employee_name,
            *dates,
            source,
        )

    def make_stage_csv(header: list[str], line_terminator: str) -> str:
        buffer = io.StringIO()
        writer = csv.writer(buffer, lineterminator=line_terminator)
        writer.writerow(header)
        for _ in range(30):
            record = [
                choice(ID_CELLS),
                "HOT",
                choice(NAMES),
                "12.0",
                choice(NAMES),
                choice(DATE_CELLS),
                choice(DATE_CELLS),
                "x",
                "",
            ]
            writer.writerow(record[: choice([0, 3, 6, 8, 8, 8, 8, 9])])
        return buffer.getvalue().removesuffix(line_terminator)

    sheet_rows = [
        (
            choice(["a.xlsx", "B.xlsx", "ｚ.xlsx", "🌿.xlsx"]),
            row_number,
            *make_sheet_cells(),
            choice(ARRIVAL_TIMES),
        )
        for row_number in range(2, 200)
    ]
    changes = [
        make_change_event(change_id) for change_id in rng.sample(range(-20, 500), 150)
    ]
    staged_orders = [make_staged_order() for _ in range(250)]
    headers = [
        "Order ID",
        "Customer",
        "Employee ID",
        "Order Date",
        "ShippedDate",
        "Ship Name",
    ]
    workbooks = [
        workbook(headers, *(make_sheet_cells() for _ in range(20))) for _ in range(3)
    ]
    edge_case_workbooks = [
        workbooks[0],
        workbooks[1][:200],
        b"",
        workbook(headers),
        workbook(headers[1:], ["HOT"]),
        workbook(),
    ]
    workbook_names = [
        "_a.xlsx",
        "b c+d%20.xlsx",
        "~e/f.xlsx",
        "🌿",
        "g:h.xlsx",
        "i.xlsx",
        "j.xlsx",
        "k.xlsx",
        "l.xlsx",
    ]
    csv_contents = [
        make_stage_csv(HEADER, "\n"),
        make_stage_csv(HEADER, "\r\n"),
        make_stage_csv(HEADER[::-1], "\n"),
        "",
        ",".join(HEADER),
    ]
    tables = {
        "db_customers": [*zip(CUSTOMER_IDS, ["Alpha Foods", *NAMES])],
        "db_employees": EMPLOYEES,
        "db_orders": [
            (order_id, *make_order()) for order_id in [-3, 5000000001, *range(200)]
        ],
        "db_order_changes": changes + changes[:20],
        "sheet_orders": sheet_rows + sheet_rows[:20] + sheet_rows[:1] * 20,
        "workbook_files": [
            (name, choice(ARRIVAL_TIMES), content)
            for name, content in zip(workbook_names, workbooks + edge_case_workbooks)
        ],
        "stage_files": [
            *zip(["_a.csv", "b c+d.csv", "c.csv", "d.csv", "e.csv"], csv_contents)
        ],
        "stage_orders": staged_orders
        + staged_orders[:30]
        + [("9", "HOT", None, None, None, TIMESTAMPS[8], None, "SQL_Server")] * 120,
        "report_filters": [
            (filter_id, *filter_values)
            for filter_id, filter_values in enumerate(FILTERS)
        ],
    }
    return {name: rng.sample(rows, len(rows)) for name, rows in tables.items()}

"""Thirteen synthetic order rows, each covering one rule, and the manually computed expected mart."""

from tests.builders import at

BETA_COMPANY_NAME = 'Bêta, "Fils"'

INPUT_TABLES = {
    "db_customers": [
        ("AAAAA", "Alpha Foods"),
        ("BBBBB", BETA_COMPANY_NAME),
        ("CCCCC", "Alpha Foods"),
    ],
    "db_employees": [(1, "Ana", "Roy"), (2, "Luc", None)],
    "db_orders": [
        (1, "AAAAA", 1, at("1996-01-31 23:30"), at("1996-02-03")),
        (
            2,
            "CCCCC",
            1,
            at("1996-01-31 23:30"),
            at("1996-02-04"),
        ),  # different customer ID, same company name
        (3, "BBBBB", 2, at("1996-02-29"), None),  # the employee has no last name
        (
            4,
            "ZZZZZ",
            None,
            at("1996-04-01"),
            at("1996-03-01"),
        ),  # unknown customer, shipped before ordered
        (
            5,
            "AAAAA",
            1,
            None,
            at("1996-04-02"),
        ),  # takes precedence in deduplication despite a null order date
    ],
    "sheet_orders": [
        (
            "a.xlsx",
            2,
            "3.0",
            "AAAAA",
            "1.0",
            "2006-01-15",
            "2006-01-20",
        ),  # dropped as a duplicate of a database row
        (
            "a.xlsx",
            3,
            "5.0",
            "AAAAA",
            "1.0",
            "2006-01-16",
        ),  # dropped as a duplicate of the undated database row
        (
            "a.xlsx",
            4,
            "6.0",
            " BBBBB ",
            "1.0",
            "2006-01-17",
            "pending",
            "Dock 4",
        ),  # customer lookup overrides ship name
        (
            "a.xlsx",
            5,
            "6.0",
            "AAAAA",
            "1.0",
            "2006-01-18",
            "2006-01-19",
        ),  # dropped as a duplicate of the row above
        (
            "a.xlsx",
            6,
            "7.0",
            "Gamma Ltd",
            "Ana Roy",
            "2006-02-01",
            "2006-02-02",
            "Dock 9",
        ),  # names are not join keys
        ("a.xlsx", 7, "8.0", "AAAAA", "1.0", "not a date"),
        (
            "a.xlsx",
            8,
            None,
            "AAAAA",
            "1.0",
            "2006-03-01",
        ),  # deduplication keeps the first row with a null order ID
        ("a.xlsx", 9, "N/A", "BBBBB", "1.0", "2006-03-02"),
    ],
}

EXPECTED_MART = [
    (
        None,
        "AAAAA",
        "Alpha Foods",
        "1",
        "Ana Roy",
        at("2006-03-01"),
        None,
        "Excel_Orders",
        "Non Livré",
    ),
    (
        "7",
        "Gamma Ltd",
        "Dock 9",
        "Ana Roy",
        "Non Assigné",
        at("2006-02-01"),
        at("2006-02-02"),
        "Excel_Orders",
        "Livré",
    ),
    (
        "6",
        "BBBBB",
        BETA_COMPANY_NAME,
        "1",
        "Ana Roy",
        at("2006-01-17"),
        None,
        "Excel_Orders",
        "Non Livré",
    ),
    (
        "4",
        "ZZZZZ",
        "Client Inconnu",
        None,
        "Non Assigné",
        at("1996-04-01"),
        at("1996-03-01"),
        "SQL_Server",
        "Livré",
    ),
    (
        "3",
        "BBBBB",
        BETA_COMPANY_NAME,
        "2",
        "Non Assigné",
        at("1996-02-29"),
        None,
        "SQL_Server",
        "Non Livré",
    ),
    (
        "1",
        "AAAAA",
        "Alpha Foods",
        "1",
        "Ana Roy",
        at("1996-01-31 23:30"),
        at("1996-02-03"),
        "SQL_Server",
        "Livré",
    ),
    (
        "2",
        "CCCCC",
        "Alpha Foods",
        "1",
        "Ana Roy",
        at("1996-01-31 23:30"),
        at("1996-02-04"),
        "SQL_Server",
        "Livré",
    ),
]

"""Tests for the edit-distance join (against brute force) and customer entity resolution. All names are fictional."""

from collections import defaultdict
from random import Random

import pytest

from orderloom import schema
from orderloom.functions.text import MISSING_TOKENS
from orderloom.operators.similarity import find_similar_pairs
from orderloom.quality import queries
from orderloom.quality.unify import build_company_records, customer_aliases
from orderloom.sources.tables import read_tables
from tests.builders import at, frame, write_tables
from tests.comparison import assert_same_rows, records, run_sql, to_tuples


def edit_distance(left, right):
    row = list(range(len(right) + 1))
    for i, left_char in enumerate(left, start=1):
        prev_row, row = row, [i]
        for j, right_char in enumerate(right):
            row.append(
                min(
                    prev_row[j + 1] + 1,
                    row[j] + 1,
                    prev_row[j] + (left_char != right_char),
                )
            )
    return row[-1]


def brute_force_close_pairs(texts, names, limit):
    candidates = (
        (text, name)
        for text in texts
        for name in names
        if abs(len(text) - len(name)) <= limit
    )
    return [
        (text, name, distance)
        for text, name in candidates
        if (distance := edit_distance(text, name)) <= limit
    ]


def add_typos(name, rng):
    for _ in range(rng.randrange(4)):
        index = rng.randrange(len(name) + 1)
        name = (
            name[:index]
            + rng.choice(["", "a", "é", "🌿"])
            + name[index + rng.randrange(2) :]
        )
    return name


@pytest.mark.parametrize(("limit", "bucket_names"), [(2, 1000), (2, 3), (1, 6)])
def test_find_similar_pairs_matches_brute_force(spark, limit, bucket_names):
    rng = Random(5)
    stems = ("".join(rng.choices("abé🌿", k=rng.randrange(6))) for _ in range(200))
    names = sorted(
        {stem + rng.choice(["", " ltd", " & fils"]) for stem in stems}
        | {"long name " * 12}
    )
    texts = {add_typos(name, rng) for name in names for _ in range(2)}
    input_dfs = (
        frame(spark, "value string", [(value,) for value in values])
        for values in (texts, names)
    )
    assert_same_rows(
        find_similar_pairs(*input_dfs, limit, bucket_names),
        brute_force_close_pairs(texts, names, limit),
    )


@pytest.mark.parametrize("tables", ["small_tables", "awkward_tables"])
def test_ship_names_match_nearest_customer(spark, request, tables):
    folder = request.getfixturevalue(tables)
    customers = to_tuples(
        run_sql(
            "SELECT customer_id, company_name FROM db_customers WHERE trim(company_name) <> ''",
            folder,
        )
    )
    expected = []
    for (ship_name,) in to_tuples(
        run_sql("SELECT DISTINCT ship_name FROM sheet_orders", folder)
    ):
        if ship_name is not None and ship_name not in MISSING_TOKENS:
            texts = [ship_name.strip().lower()] if ship_name.strip() else []
            candidates = [
                (pair[2], key)
                for key, name in customers
                for pair in brute_force_close_pairs(texts, [name.strip().lower()], 2)
            ]
            min_distance, key = min(candidates, default=(None, None))
            expected.append(
                (
                    ship_name,
                    key,
                    min_distance,
                    sum(distance == min_distance for distance, _ in candidates),
                )
            )
    assert_same_rows(queries.match_ship_names(spark, folder), expected)


def test_resolves_each_alias_type_to_its_company(spark):
    customers = [
        ("ALPHA", "Alpha Foods"),
        ("ALPHA.0", "Other Traders"),
        ("0042", "Bistro Nord"),
        ("TWIN", "Bistro Nord"),
    ]
    expected = {
        ("ALPHA", "Alpha Conserves"): ("ALPHA", "id"),  # a former name
        ("ALPHA", "Other Traders"): ("ALPHA.0", "id"),
        (" alpha", None): ("ALPHA", "id"),
        ("42.0", None): ("0042", "id"),
        ("TWIN", "Bistro Nord"): (
            "TWIN",
            "id",
        ),  # a different customer with the same name is not merged
        ("RETIRED", "Alpha Conserves"): ("ALPHA", "name"),
        ("ALPHA FOODS", None): ("ALPHA", "name"),
        (None, "Alpha  Foods - Quai 4"): ("ALPHA", "name"),
        ("ALPHX", "Alhpa Conserves"): ("ALPHA", "similar_name"),
        ("RETIRED", None): ("ALPHA", "shared_id"),
    }
    unmatched_rows = [
        ("NEW1", "Zeta Import"),
        ("NEW2", "ZETA IMPORT"),
        ("NEW2", "ZETA IMPORT"),
        ("NEW2", None),
    ]
    aliases_df = customer_aliases(
        frame(spark, schema.CUSTOMERS, customers),
        frame(
            spark,
            "customer_id string, ship_name string",
            [*unmatched_rows, ("N/A", "nan")],
        ),
        frame(spark, "customer_id string, company_name string", expected),
    )
    actual = {
        (row["customer_id"], row["name"]): (row["company_id"], row["matched_by"])
        for row in records(aliases_df)
    }
    assert {alias: actual[alias] for alias in expected} == expected
    assert_same_rows(
        build_company_records(aliases_df).select(
            "company_name", "in_database", "order_rows"
        ),
        [
            ("Alpha Foods", True, 7),
            ("Other Traders", True, 1),
            ("Bistro Nord", True, 1),
            ("Bistro Nord", True, 1),
            ("ZETA IMPORT", False, 4),
        ],
    )


def test_placeholder_ids_do_not_merge_companies_and_ambiguous_matches_are_flagged(
    spark,
):
    customers = [
        ("ALPHA", "Alpha Foods"),
        ("B1", "Twin Traders"),
        ("B2", "Twin Traders"),
    ]
    aliases = [
        ("?", "Alpha Foods"),
        ("?", "Zeta Import"),
        ("?", "Bistro Nord"),
        ("?", None),
        ("ONLY", None),
    ]
    aliases += [
        ("TBD", "Omega Wines"),
        ("TBD", "Kappa Fish"),
        ("TBD", "Kappa Fishh"),
        (None, "Twin Traders"),
    ]
    aliases_df = customer_aliases(
        frame(spark, schema.CUSTOMERS, customers),
        frame(spark, "customer_id string, ship_name string", aliases),
        frame(spark, "customer_id string, company_name string", []),
    )
    groups = defaultdict(set)
    for row in records(aliases_df.where("order_rows > 0")):
        groups[row["company_id"]].add(
            (row["name"] or row["customer_id"], row["matched_by"])
        )
    assert groups.pop("ALPHA") == {("Alpha Foods", "name")}
    assert groups.pop("B1") == {("Twin Traders", "ambiguous_name")}
    assert groups.pop(None) == {("?", "unplaced"), ("ONLY", "unplaced")}
    new_companies = sorted(
        sorted(name for name, _ in group) for group in groups.values()
    )
    assert new_companies == [
        ["Bistro Nord"],
        ["Kappa Fish", "Kappa Fishh"],
        ["Omega Wines"],
        ["Zeta Import"],
    ]


def test_resolves_companies_from_ship_names_when_ids_are_masked(spark, medium_tables):
    labels_sql = """SELECT customer_id, ship_name FROM sheet_orders JOIN db_customers USING (customer_id)
        WHERE length(ship_name) > 8"""
    labels = run_sql(labels_sql, medium_tables)
    customers_df, staged_df = read_tables(
        spark, medium_tables, "db_customers", "stage_orders"
    )
    masked_df = frame(
        spark,
        "customer_id string, ship_name string",
        [(None, name) for _, name in to_tuples(labels)],
    )
    aliases = records(customer_aliases(customers_df, masked_df, staged_df))
    actual = {
        row["name"]: row["company_id"] for row in aliases if row["customer_id"] is None
    }
    assert (
        sum(actual[name] == key for key, name in to_tuples(labels))
        > 0.95 * labels.num_rows
    )
    unresolved = {
        row["name"]
        for row in aliases
        if row["matched_by"] in ("ambiguous_name", "new", "unplaced")
    }
    assert (
        sum(
            actual[name] != key
            for key, name in to_tuples(labels)
            if name not in unresolved
        )
        < 0.01 * labels.num_rows
    )
    assert len(aliases) == len({(row["customer_id"], row["name"]) for row in aliases})


def test_top_companies_counts_all_orders_of_renamed_customer(spark, tmp_path):
    aliases = [
        ("A", "Old Name"),
        ("A", "New Name"),
        ("a", None),
        (None, "Old Nme"),
        (None, None),
    ]
    aliases += [("B", "Steady")] * 3 + [("C", "Steady")]
    tables = {
        "db_customers": [("A", "New Name"), ("B", "Steady"), ("C", "Steady")],
        "sheet_orders": [],
        "stage_orders": [
            ("1", *alias, None, None, at("2024-01-01")) for alias in aliases
        ]
        + [("2", "C")],
    }
    assert to_tuples(queries.top_companies(spark, write_tables(tmp_path, tables))) == [
        (1, "A", "New Name", 4, 0),
        (2, "B", "Steady", 3, 0),
        (3, "C", "Steady", 1, 0),
    ]

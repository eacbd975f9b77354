"""Customer entity resolution: consolidate id and name variants into one record per company.

Each database customer is a separate company. Customers that share a name are not merged, since
unrelated companies can have the same name and acquisitions transfer names. Every other alias,
a raw (id, name) pair, is assigned to a company by the first rule that matches:

1. `id`: its id matches a customer's, ignoring padding, case, '.0' and leading zeros.
2. `name`, `similar_name`: its name, or a name entered in its id cell, is an exact or fuzzy
   match for a name resolved in step 1. This covers former names and retired ids.
   `ambiguous_name` marks a name that matches several companies equally well.
3. `new`: the remaining names are clustered into new companies.
4. `shared_id`: it has no name, and all named aliases with its unknown id resolve to one company.

An unknown id may be a placeholder such as '?', so it links two names only if they are
similar. An unnamed alias whose id maps to no company, or to several, stays `unplaced`.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.functions import fold_name, normalize_id, null_tokens
from orderloom.operators.columns import union_sources
from orderloom.operators.components import connected_components
from orderloom.operators.dedup import dedup_by_priority
from orderloom.operators.similarity import find_match_candidates
from orderloom.operators.skew import lookup
from orderloom.workspace import materialize

# Prefix for the `company_id` of a company that is not in the database.
NEW_COMPANY_PREFIX = "new:"

# Fuzzy name matching allows one edit per this many characters, up to two edits.
_CHARACTERS_PER_TYPO = 6
_MAX_TYPOS = 2
# Names that share an unknown id use a looser threshold: one edit per this many characters.
_CHARACTERS_PER_DIFFERENCE = 4

_ALIAS_COLUMNS = ["customer_id", "name", "order_rows", "id_key", "name_key"]


def customer_aliases(
    customers: DataFrame, sheet: DataFrame, stage: DataFrame
) -> DataFrame:
    """Return each alias with its order row count, resolved company and match rule (`matched_by`)."""
    by_id = materialize(
        _match_by_id(materialize(_collect_aliases(customers, sheet, stage)), customers)
    )
    is_matched = F.col("company_id").isNotNull()
    by_name = materialize(
        _match_by_name(
            by_id.where(~is_matched).select(*_ALIAS_COLUMNS), by_id.where(is_matched)
        )
    )
    is_unmatched_unnamed = ~is_matched & F.col("name_key").isNull()
    named = materialize(
        _cluster_unmatched_aliases(by_name.where(~is_unmatched_unnamed))
    )
    unnamed = _match_by_shared_id(
        by_name.where(is_unmatched_unnamed).select(*_ALIAS_COLUMNS), named
    )
    aliases = materialize(union_sources([by_id.where(is_matched), named, unnamed]))

    # The canonical name is the database name, falling back to the name of the alias with the most orders.
    priority = [F.desc_nulls_last("is_current"), F.desc("order_rows"), "name"]
    canonical_names = dedup_by_priority(
        aliases.where(F.col("name_key").isNotNull()), ["company_id"], priority
    )
    resolved = lookup(
        aliases,
        canonical_names.select("company_id", F.col("name").alias("company_name")),
        ["company_id"],
    )
    return resolved.select(
        "customer_id", "name", "order_rows", "company_id", "company_name", "matched_by"
    )


def build_company_records(aliases: DataFrame) -> DataFrame:
    """Aggregate the output of `customer_aliases` to one row per company, with id, name and order row counts."""
    matched = aliases.dropna(subset="company_id")
    return matched.groupBy("company_id", "company_name").agg(
        F.bool_or(F.col("matched_by") == "id").alias("in_database"),
        F.count_distinct("customer_id").alias("id_count"),
        F.count_distinct("name").alias("name_count"),
        F.sum("order_rows").alias("order_rows"),
        F.sum(
            F.when(
                F.col("matched_by") == "ambiguous_name", F.col("order_rows")
            ).otherwise(0)
        ).alias("doubtful_rows"),
    )


def with_canonical_company(orders: DataFrame, aliases: DataFrame) -> DataFrame:
    """Replace the customer id and name in raw-stage `orders` with their canonical values for reporting."""
    companies = aliases.select(
        "customer_id",
        F.col("name").alias("company_name"),
        "company_id",
        F.col("company_name").alias("title"),
    )
    joined = lookup(
        orders, companies, ["customer_id", "company_name"], match_nulls=True
    )
    canonical = joined.withColumns(
        {"customer_id": F.col("company_id"), "company_name": F.col("title")}
    )
    return canonical.select(*orders.columns)


def _id_key(id_column: str) -> Column:
    return F.regexp_replace(F.upper(normalize_id(id_column)), "^0+(?=[0-9])", "")


def _name_key(name_column: str) -> Column:
    """Normalize case and whitespace, and strip a delivery point suffix such as ' - Quai 4'."""
    return fold_name(
        F.regexp_replace(
            F.regexp_replace(name_column, r"(?U)\s+", " "), r" - \S+ [0-9]+ ?$", ""
        )
    )


def _collect_aliases(
    customers: DataFrame, sheet: DataFrame, stage: DataFrame
) -> DataFrame:
    columns = ("customer_id", "name", "is_order")
    records = union_sources(
        [
            customers.select("customer_id", "company_name", F.lit(False)).toDF(
                *columns
            ),
            sheet.select(
                null_tokens("customer_id"), null_tokens("ship_name"), F.lit(True)
            ).toDF(*columns),
            stage.select("customer_id", "company_name", F.lit(True)).toDF(*columns),
        ]
    )
    return (
        records.groupBy("customer_id", "name")
        .agg(
            F.count_if("is_order").alias("order_rows"),
            F.bool_or(~F.col("is_order")).alias("is_current"),
        )
        .withColumns({"id_key": _id_key("customer_id"), "name_key": _name_key("name")})
    )


def _match_by_id(aliases: DataFrame, customers: DataFrame) -> DataFrame:
    """Match aliases to customers on normalized id, breaking ties by name and then by exact id."""
    customer_keys = customers.select(
        "customer_id",
        _id_key("customer_id").alias("id_key"),
        _name_key("company_name").alias("name_key"),
    )
    match_rules = {
        "by_both": ["id_key", "name_key"],
        "by_exact_id": ["customer_id"],
        "by_loose_id": ["id_key"],
    }
    matched = aliases
    for rule, join_keys in match_rules.items():
        ids_by_key = customer_keys.groupBy(*join_keys).agg(
            F.min("customer_id").alias(rule)
        )
        matched = lookup(matched, ids_by_key, join_keys, drawn_from=aliases)
    company_id = F.coalesce(
        F.when(F.col("is_current"), F.col("customer_id")), *match_rules
    )
    return matched.select(
        *aliases.columns,
        company_id.alias("company_id"),
        F.lit("id").alias("matched_by"),
    )


def _match_by_name(aliases: DataFrame, resolved: DataFrame) -> DataFrame:
    """Fuzzy match aliases by name, preferring the company that currently has it, then the one that used it most."""
    name_counts = (
        resolved.where(F.col("name_key").isNotNull())
        .groupBy(F.col("name_key").alias("name"), "company_id")
        .agg(
            F.bool_or("is_current").alias("is_current"),
            F.sum("order_rows").alias("support"),
        )
    )
    name_lookup = materialize(
        _select_best_matches(
            name_counts.withColumns(
                {"distance": F.lit(0), "is_contested": F.lit(False)}
            ),
            "name",
        )
    )

    enriched = aliases.withColumn("id_as_name", _name_key("customer_id"))
    query_names = (
        enriched.select(F.explode(F.array("name_key", "id_as_name")))
        .dropna()
        .distinct()
    )
    candidates = find_match_candidates(
        query_names, name_lookup.select("name"), _MAX_TYPOS
    )
    within_threshold = candidates.where(
        F.col("distance") * _CHARACTERS_PER_TYPO <= F.length("name")
    )
    nearest = _select_best_matches(
        within_threshold.join(name_lookup.drop("distance"), "name"), "text"
    )
    matches = materialize(
        nearest.select(
            "text", F.struct("distance", "is_contested", "company_id").alias("hit")
        )
    )

    for join_key in ("id_as_name", "name_key"):
        enriched = lookup(
            enriched, matches.toDF(join_key, f"{join_key}_hit"), [join_key]
        )
    best = F.least("id_as_name_hit", "name_key_hit")
    matched_by = (
        F.when(best["is_contested"], "ambiguous_name")
        .when(best["distance"] > 0, "similar_name")
        .otherwise("name")
    )
    return enriched.select(
        *_ALIAS_COLUMNS,
        best["company_id"].alias("company_id"),
        matched_by.alias("matched_by"),
    )


def _select_best_matches(candidates: DataFrame, key: str) -> DataFrame:
    """Select the best candidate per `key`, setting `is_contested` if companies tie on `distance` and `is_current`."""
    priority = [F.col("distance"), ~F.col("is_current")]
    best = F.min_by(
        F.struct(*candidates.columns),
        F.struct(*priority, -F.col("support"), "company_id"),
    )
    min_tied_id = F.min_by("company_id", F.struct(*priority, "company_id"))
    max_tied_id = F.max_by(
        "company_id", F.struct(-F.col("distance"), "is_current", "company_id")
    )
    is_ambiguous = best["is_contested"] | (min_tied_id != max_tied_id)
    return (
        candidates.groupBy(key)
        .agg(best.withField("is_contested", is_ambiguous).alias("best"))
        .select("best.*")
    )


def _cluster_unmatched_aliases(aliases: DataFrame) -> DataFrame:
    """Assign a company to the named `aliases` that are still unmatched.

    Each unknown id gets an anchor: an already matched alias, or else its most frequent name. Names
    similar to the anchor's are assigned to its company. Otherwise, identical names form one company.
    """
    priority = [
        F.col("company_id").isNull(),
        F.desc("order_rows"),
        "name_key",
        "company_id",
    ]
    anchors = dedup_by_priority(
        aliases.dropna(subset=["id_key", "name_key"]), ["id_key"], priority
    )
    anchors = anchors.select(
        "id_key",
        F.col("name_key").alias("leader"),
        F.col("company_id").alias("leaders_company"),
    )
    unmatched = lookup(aliases.where(F.col("company_id").isNull()), anchors, ["id_key"])
    is_similar = F.levenshtein(
        "name_key", "leader"
    ) * _CHARACTERS_PER_DIFFERENCE <= F.length("leader")
    edges = unmatched.select(
        "name_key", F.when(is_similar, F.col("leader")).otherwise(F.col("name_key"))
    )
    clustered = lookup(
        unmatched,
        connected_components(edges).toDF("name_key", "component"),
        ["name_key"],
    )
    anchor_company_id = F.when(is_similar, F.col("leaders_company"))
    company_id = F.coalesce(
        anchor_company_id, F.concat(F.lit(NEW_COMPANY_PREFIX), "component")
    ).alias("company_id")
    matched_by = (
        F.when(anchor_company_id.isNull(), "new")
        .otherwise("similar_name")
        .alias("matched_by")
    )
    return aliases.dropna(subset="company_id").unionByName(
        clustered.select(*_ALIAS_COLUMNS, company_id, matched_by)
    )


def _match_by_shared_id(aliases: DataFrame, resolved: DataFrame) -> DataFrame:
    unique_company_id = F.when(
        F.min("company_id") == F.max("company_id"), F.min("company_id")
    ).alias("company_id")
    joined = lookup(
        aliases, resolved.groupBy("id_key").agg(unique_company_id), ["id_key"]
    )
    return joined.withColumn(
        "matched_by",
        F.when(F.col("company_id").isNull(), "unplaced").otherwise("shared_id"),
    )

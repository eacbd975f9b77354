"""Predefined queries that run the corpus operators on a folder of tables, with DuckDB SQL equivalents where possible."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.llm.decontamination import find_benchmark_matches, flag_contamination
from orderloom.llm.frames import ensure_parallelism, text_or_empty
from orderloom.llm.host_quality import BASE_RULES, evaluate_quality_by_host
from orderloom.llm.license_templates import FAMILY_NAMES
from orderloom.llm.licenses import scan_licenses
from orderloom.llm.main_text import extract_main_text
from orderloom.llm.mixing import mix_sources
from orderloom.llm.near_duplicates import find_near_duplicate_groups
from orderloom.llm.repeated_passages import remove_repeated_passages
from orderloom.llm.sharding import write_shards
from orderloom.llm.tables import read_corpus_table
from orderloom.llm.toxicity import train_toxicity_model
from orderloom.workspace import make_scratch_path

SHARDS = 24


def is_held_out() -> Column:
    """Return whether `doc_id` is in the 20% holdout split, whose labels are used for evaluation, never training."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Return the main text of each web page and its length in code points."""
    texts = extract_main_text(read_corpus_table(spark, folder, "pages"))
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def license_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's license family mention positions, declared licenses and best match coverage."""
    family_names = [template.wording for template in FAMILY_NAMES]
    scans = scan_licenses(read_corpus_table(spark, folder, "documents"))

    def format_labels(column_name: str) -> Column:
        return F.array_join(F.sort_array(F.array_distinct(column_name)), ",")

    return scans.withColumn(
        "base", F.filter("matches", lambda match: match["wording"].isin(family_names))
    ).select(
        "doc_id",
        "n_words",
        F.size("base").cast("long").alias("n_base"),
        F.array_min("base.start").alias("first_word"),
        F.array_max("base.start").alias("last_word"),
        format_labels("base.label").alias("base_labels"),
        format_labels("matches.label").alias("labels"),
        F.coalesce(F.array_max("matches.coverage"), F.lit(0.0)).alias("score"),
    )


LICENSE_NAME_PLACES_SQL = r"""
WITH split AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM documents
), words AS (
    SELECT doc_id, unnest(words) AS word, unnest(range(len(words))) AS place FROM split
), named AS (
    SELECT doc_id, place, CASE
        WHEN word IN ('mit', 'apache') AND lead(word) OVER text = 'license' THEN word
        WHEN word = 'general' AND lead(word) OVER text = 'public' AND lead(word, 2) OVER text = 'license' THEN 'gpl'
    END AS label
    FROM words WINDOW text AS (PARTITION BY doc_id ORDER BY place) QUALIFY label IS NOT NULL
)
SELECT doc_id, any_value(len(words)) AS n_words, count(label) AS n_base, min(place) AS first_word,
    max(place) AS last_word, coalesce(string_agg(DISTINCT label, ',' ORDER BY label), '') AS base_labels
FROM split LEFT JOIN named USING (doc_id) GROUP BY doc_id
"""


def shard_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Write the documents as shuffled shards of equal row count and return each record's size and checksum."""
    sharded = write_shards(
        read_corpus_table(spark, folder, "documents"),
        make_scratch_path(spark, "shards"),
        SHARDS,
    )
    return sharded.select(
        "doc_id",
        (F.octet_length(text_or_empty()).cast("long") + 8).alias("size"),
        F.crc32(text_or_empty().cast("binary")).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Flag benchmark contamination in each document and report what it matches."""
    documents = read_corpus_table(spark, folder, "documents")
    return flag_contamination(
        documents,
        find_benchmark_matches(
            documents, read_corpus_table(spark, folder, "benchmark")
        ),
    )


def repeated_passage_removal(spark: SparkSession, folder: str) -> DataFrame:
    """Remove repeated passages of 100+ bytes and return each document's removal counts and a hash of what remains."""
    return remove_repeated_passages(
        read_corpus_table(spark, folder, "documents"), window=100
    ).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Group near-duplicates (3-word shingles, similarity threshold 0.85) and flag each group's representative."""
    groups = find_near_duplicate_groups(
        read_corpus_table(spark, folder, "documents"), shingle_words=3, threshold=0.85
    )
    return groups.withColumn("kept", F.col("doc_id") == F.col("component_id"))


NEAR_DUPLICATES_SQL = r"""
WITH RECURSIVE split AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS words
    FROM documents
), words AS (
    SELECT doc_id, len(words) AS n_words, unnest(words) AS word, unnest(range(len(words))) AS place FROM split
), shingles AS (
    SELECT DISTINCT doc_id, concat_ws(' ', word, lead(word) OVER text, lead(word, 2) OVER text) AS shingle
    FROM words WINDOW text AS (PARTITION BY doc_id ORDER BY place) QUALIFY place < greatest(n_words - 2, 1)
), sizes AS (
    SELECT doc_id, count(shingle) AS n_shingles FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), shared AS (
    SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS common
    FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL
), links AS (
    SELECT one, other FROM shared JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
    WHERE 100 * common >= 85 * (a.n_shingles + b.n_shingles - common)
), reached(doc_id, target) AS (
    SELECT doc_id, doc_id FROM documents UNION SELECT doc_id, other FROM reached JOIN links ON one = target
)
SELECT doc_id, n_shingles, min(target) AS component_id, doc_id = min(target) AS kept
FROM sizes JOIN reached USING (doc_id) GROUP BY doc_id, n_shingles
"""


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's quality metrics, failed rules and whether it is kept after host-level filtering."""
    return evaluate_quality_by_host(
        read_corpus_table(spark, folder, "documents")
    ).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        F.arrays_overlap("failed_rules", F.lit(list(BASE_RULES))).alias("base_failed"),
        "kept",
        F.array_join("failed_rules", ",").alias("failed_rules"),
        "host",
        "host_failure_rate",
        "host_rejected",
    )


TEXT_MEASURES_SQL = r"""
WITH split AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words,
        len(regexp_extract_all(coalesce(text, ''), '[#*$%&|<>]')) AS n_symbols,
        [line FOR line IN split(coalesce(text, ''), chr(10)) IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM documents
), words AS (
    SELECT doc_id, unnest(words) AS word, unnest(range(len(words))) AS place FROM split
), triples AS (
    SELECT doc_id, place, word || ' ' || lead(word) OVER text || ' ' || lead(word, 2) OVER text AS triple
    FROM words WINDOW text AS (PARTITION BY doc_id ORDER BY place)
), repeated AS (
    SELECT doc_id, place FROM triples QUALIFY count(triple) OVER (PARTITION BY doc_id, triple) > 1
), covered AS (
    SELECT doc_id, count(DISTINCT place) AS n_covered
    FROM (SELECT doc_id, unnest(range(place, place + 3)) AS place FROM repeated) GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(length(array_to_string(words, '')), 0) AS word_chars, n_symbols,
    len(lines) - len(list_distinct(lines)) AS n_dup_lines, coalesce(n_covered, 0) AS n_repeat_words,
    n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed
FROM split LEFT JOIN covered USING (doc_id)
"""


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """Build a corpus-sized mixture with smoothed source weights and return one row per document occurrence."""
    mixture = mix_sources(read_corpus_table(spark, folder, "documents"))
    return mixture.select(
        "doc_id", "source", "n_chars", "source_weight", "epoch", "progress"
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's toxicity with a model trained without the held-out labels."""
    documents = read_corpus_table(spark, folder, "documents")
    model = train_toxicity_model(
        documents, read_corpus_table(spark, folder, "labels").where(~is_held_out())
    )
    score = model.score(F.col("text")).alias("score")
    scored = ensure_parallelism(documents.select("doc_id", "text")).select(
        "doc_id", is_held_out().alias("held_out"), score
    )
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))

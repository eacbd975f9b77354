"""Parse externally supplied raw-stage CSV files, which may have unexpected headers or malformed records.

Spark's CSV source cannot number records or validate each file's header, does not distinguish
too few fields from too many, and cannot split a file with multiline fields. The text is
therefore parsed with Spark's regular expression functions.

Parsed records have the columns `file_name`, `header_ok`, `record_no` (0 for the header),
`record` (the raw text), `fields`, and `reason` (the rejection reason, if any).
"""

import re

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom import filesystem, schema
from orderloom.errors import SourceUnavailable
from orderloom.functions import null_tokens, parse_timestamp
from orderloom.operators.columns import union_sources
from orderloom.operators.ordered_groups import OrderedGroups
from orderloom.operators.skew import lookup, repartition_if_small
from orderloom.sources.folders import (
    IGNORED_FILES_PATTERN,
    InputFiles,
    relative_file_name,
)
from orderloom.sources.stages import ROWS_TABLE, open_stage, set_aside
from orderloom.workspace import materialize

HEADER = [schema.CSV_HEADERS[name] for name in schema.RAW_STAGE.names]

# Files up to this size are read whole by a single task, which avoids a shuffle.
WHOLE_FILE_BYTES = 64 * 2**20

# Longer records are attributed to an unclosed quote and their lines are rejected, unless all their quoting is valid.
MAX_RECORD_LINES = 1_000

# Extensions that Spark decompresses automatically. For these, file size is a poor estimate of text size.
_COMPRESSED_FILE_PATTERN = r"\.(bz2|deflate|gz|lz4|snappy|zst)$"

# A field is an optional quoted part followed by anything up to a comma or line ending. Quantifiers
# are possessive, so matching takes linear time and constant stack space regardless of field length.
_QUOTED = r'(?:"[^"]*+")*+'
_UNQUOTED = r"(?:[^,\r\n]++|\r(?!\n))*+"
_FIELD = _QUOTED + _UNQUOTED
_EMPTY_LINES = r"(?:\r?\n)*+"
_RECORD = rf"\G{_EMPTY_LINES}(?!\z)({_FIELD}(?:,{_FIELD})*+)"
_HEADER_FIRST = (
    rf"\A{_EMPTY_LINES}"
    + ",".join(f'(?:{name}|"{name}")' for name in HEADER)
    + r"(?:\r?\n|\z)"
)
_ENDS_IN_QUOTES = rf'\A(?:{_QUOTED}(?!"){_UNQUOTED},)*+{_QUOTED}"'
# A closing quote is valid only at the end of its field.
_VALID_FIELD = rf'(?:(?:"[^"]*+")++|(?!"){_UNQUOTED})'
_VALID_RECORD = rf"\A(?:{_VALID_FIELD},)*+{_VALID_FIELD}\z"


def read_records(
    spark: SparkSession, path: str, whole_file_bytes: int = WHOLE_FILE_BYTES
) -> DataFrame:
    """Read records from a UTF-8 CSV file, a directory (recursively) or a stage.

    Files are validated by header, not by name or size. Raises `SourceUnavailable` if there are no readable files.
    """
    path = _resolve_input_path(spark, path)
    listing = InputFiles.at(spark, path)
    if not listing.readable:
        detail = (
            ", only empty or hidden files" if listing.empty or listing.hidden else ""
        )
        raise SourceUnavailable(
            f"there is no raw stage at {path}{detail}; run the extract job first"
        )
    # Spark URL-encodes the path but leaves plus signs literal, so escape them before decoding.
    name = relative_file_name(
        spark,
        path,
        F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B"))),
    )
    size = F.when(~name.rlike(_COMPRESSED_FILE_PATTERN), F.col("_metadata.file_size"))
    is_input = ~name.rlike(IGNORED_FILES_PATTERN)
    is_small = F.coalesce(size <= whole_file_bytes, F.lit(False))

    small_files = spark.read.text(path, wholetext=True, recursiveFileLookup=True).where(
        is_input & is_small
    )
    dfs = [
        split_records(
            small_files.select(name.alias("file_name"), F.col("value").alias("content"))
        )
    ]
    if any(
        length > whole_file_bytes or re.search(_COMPRESSED_FILE_PATTERN, file)
        for file, length in listing.readable.items()
    ):
        lines = spark.read.text(path, lineSep="\n", recursiveFileLookup=True).where(
            is_input & ~is_small
        )
        # Within a file split, the generated IDs increase in read order.
        line_position = F.struct(
            "_metadata.file_block_start", F.monotonically_increasing_id()
        )
        dfs.append(
            _merge_multiline_records(
                lines.select(name, size, line_position, "value").toDF(
                    "file_name", "size", "place", "line"
                )
            )
        )
    if reasons := dict.fromkeys(listing.empty, "foreign_header") | dict.fromkeys(
        listing.hidden, "hidden_name"
    ):
        skipped_files = spark.createDataFrame(
            pa.table({"file_name": list(reasons), "reason": list(reasons.values())})
        )
        dfs.append(
            skipped_files.withColumns(
                {"header_ok": F.lit(False), "record_no": F.lit(0)}
            )
        )
    return union_sources(dfs)


def split_records(files: DataFrame) -> DataFrame:
    """Split each file's `content` into records, stripping any BOM. A file with no records still yields a header row."""
    without_bom = files.withColumn(
        "content", F.regexp_replace("content", "\\A\N{BYTE ORDER MARK}", "")
    )
    records = without_bom.withColumn(
        "header_ok", F.col("content").rlike(_HEADER_FIRST)
    ).select(
        "file_name",
        "header_ok",
        F.posexplode_outer(F.regexp_extract_all("content", F.lit(_RECORD))).alias(
            "record_no", "record"
        ),
    )
    record = F.col("record")
    exceeds_line_limit = (
        F.octet_length(record) - F.octet_length(F.replace(record, F.lit("\n")))
        >= MAX_RECORD_LINES
    )
    exploded = records.withColumn(
        "is_broken", exceeds_line_limit & ~record.rlike(_VALID_RECORD)
    ).select(
        "file_name",
        "header_ok",
        F.coalesce("record_no", F.lit(0)).cast("long").alias("record_no"),
        "is_broken",
        F.explode(
            F.when(F.col("is_broken"), F.split(record, r"\r?\n")).otherwise(
                F.array(record)
            )
        ).alias("record"),
    )
    # Repartition by record rather than by file to avoid skew, since one file may dominate a small input.
    return _with_fields(repartition_if_small(exploded, "file_name", "record_no"))


def get_accepted_records(records: DataFrame) -> DataFrame:
    """Return valid records as raw-stage string columns. Null tokens and missing fields become null."""
    columns = (
        null_tokens(F.get("fields", index)).alias(name)
        for index, name in enumerate(schema.RAW_STAGE.names)
    )
    return records.where(_is_accepted()).select("file_name", "record_no", *columns)


def get_rejected_records(records: DataFrame) -> DataFrame:
    """Return rejects with their reason: a header row per invalid or hidden file, and malformed records or lines."""
    return records.dropna(subset="reason").select(
        "file_name", "record_no", "reason", "record"
    )


def load_records(records: DataFrame, rejects_path: str) -> DataFrame:
    """Quarantine rejected records at `rejects_path` and return the accepted ones. The files are parsed only once."""
    parsed = materialize(
        records.withColumn(
            "record", F.when(F.col("reason").isNotNull(), F.col("record"))
        )
    )
    set_aside(get_rejected_records(parsed), rejects_path, "files and records")
    return get_accepted_records(parsed)


def audit_files(records: DataFrame) -> DataFrame:
    """Count the records per file that were rejected, accepted, retained, and dropped for lack of an order date."""
    has_order_date = parse_timestamp(
        F.get("fields", schema.RAW_STAGE.names.index("order_date"))
    ).isNotNull()
    counts = records.groupBy("file_name", "header_ok").agg(
        F.count_if(_is_data_record() & ~_is_accepted()).alias("set_aside"),
        F.count_if(_is_accepted()).alias("rows_in"),
        F.count_if(_is_accepted() & has_order_date).alias("rows_kept"),
    )
    return counts.withColumn("rows_dropped", F.col("rows_in") - F.col("rows_kept"))


def _resolve_input_path(spark: SparkSession, path: str) -> str:
    """Return the current data directory if `path` was written by `write_stage`, otherwise `path` itself."""
    if filesystem.is_file(spark, path) or not filesystem.exists(
        spark, filesystem.join(path, ROWS_TABLE)
    ):
        return path
    stage = open_stage(spark, path, "extract")
    if stage.notes["file_format"] != "csv":
        raise SourceUnavailable(f"the raw stage at {path} is not stored as CSV")
    return stage.segments(ROWS_TABLE)[0]


def _is_data_record() -> Column:
    return F.col("header_ok") & (F.col("record_no") > 0)


def _is_accepted() -> Column:
    return _is_data_record() & F.col("reason").isNull()


def _merge_multiline_records(lines: DataFrame) -> DataFrame:
    """Reassemble records from lines read in parallel. A line that starts inside quotes continues the previous record.

    Each line either preserves the quote state (inside or outside), toggles it or resets it to a fixed value.
    The state after a line is therefore derived from the last reset and the number of toggles since.
    """
    line = F.col("line")
    opens_quote = F.col("opens")
    resets_state = F.col("settles")
    reset_point = F.struct(
        "place", (opens_quote.cast("int") - F.col("flips")).alias("offset")
    )
    ends_in_quotes = (F.col("flips") + F.coalesce("settled.offset", F.lit(0))) % 2 == 1
    starts_record = ~F.coalesce("continues", F.lit(False))
    # Balance any quotes open at the start or end of the line so it can be validated on its own.
    balanced_line = F.concat_ws(
        "",
        F.when(~starts_record, '"'),
        F.regexp_replace(line, r"\r\z", ""),
        F.when(ends_in_quotes, '"'),
    )
    has_invalid_quote = (~starts_record | ends_in_quotes) & ~balanced_line.rlike(
        _VALID_RECORD
    )
    numbered_lines = materialize(
        OrderedGroups.of(_with_quote_state(lines), ["file_name"], ["place"])
        .with_running_total("flips", (opens_quote & ~resets_state).cast("int"))
        .with_running_max("settled", F.when(resets_state, reset_point))
        .with_previous("continues", ends_in_quotes)
        .where(~(starts_record & line.isin("", "\r")))
        .with_running_total("records", starts_record.cast("int"))
        .rows()
        .withColumn("is_stray", has_invalid_quote)
        .select(
            "file_name",
            (F.col("records") - 1).alias("record_no"),
            "continues",
            "is_stray",
            "place",
            "line",
        )
    )
    # Validate records before collecting their lines, so an unclosed quote cannot exhaust one task's memory.
    multiline_groups = numbered_lines.where(
        F.col("continues") | F.col("is_stray")
    ).groupBy("file_name", "record_no")
    record_stats = multiline_groups.agg(
        F.count_if("continues").alias("count"), F.bool_or("is_stray").alias("has_stray")
    )
    malformed = materialize(
        record_stats.where(
            (F.col("count") >= MAX_RECORD_LINES) & F.col("has_stray")
        ).drop("has_stray")
    )
    flagged_lines = lookup(
        numbered_lines, malformed, ["file_name", "record_no"]
    ).withColumn("is_broken", F.isnotnull("count"))
    record_text = F.array_join(
        F.sort_array(F.collect_list(F.struct("place", "line")))["line"], "\n"
    )
    malformed_line_key = F.when(F.col("is_broken"), F.col("place")).alias("alone")
    by_record = flagged_lines.groupBy(
        "file_name", "record_no", "is_broken", malformed_line_key
    )
    records = materialize(
        by_record.agg(F.regexp_replace(record_text, r"\r\z", "").alias("record")).drop(
            "alone"
        )
    )
    header_ok = F.bool_and(F.col("record").rlike(_HEADER_FIRST)).alias("header_ok")
    headers = records.where(F.col("record_no") == 0).groupBy("file_name").agg(header_ok)
    return _with_fields(lookup(records, materialize(headers), ["file_name"]))


def _with_quote_state(lines: DataFrame) -> DataFrame:
    """Add `opens` (line ends inside quotes if it starts outside) and `settles` (same end state from either start)."""
    line = F.col("line")
    has_quote = F.col("line").contains('"')
    materialized_lines = materialize(lines)
    file_stats = materialized_lines.groupBy("file_name").agg(
        F.max(F.when(has_quote, F.col("place"))).alias("last_quote"),
        F.max("place").alias("last_line"),
        # Spark strips each LF and the 3-byte BOM, so a missing final LF can only be detected from the file size.
        (F.max("size") - F.sum(F.octet_length(line) + 1))
        .isin(-1, 2)
        .alias("lacks_last_lf"),
    )
    # A CR ends a line only when followed by LF, so pad an unterminated line with a CR to be stripped instead of its own.
    is_unterminated = F.col("lacks_last_lf") & (F.col("place") == F.col("last_line"))
    # A quote that is never closed is literal text and must not merge the rest of the file into one record.
    has_later_quote = F.coalesce(F.col("place") < F.col("last_quote"), F.lit(False))
    open_from_unquoted = has_later_quote & has_quote & line.rlike(_ENDS_IN_QUOTES)
    open_from_quoted = has_later_quote & (
        ~has_quote | F.concat(F.lit('"'), line).rlike(_ENDS_IN_QUOTES)
    )
    return lookup(materialized_lines, materialize(file_stats), ["file_name"]).select(
        "file_name",
        "place",
        F.when(is_unterminated, F.concat(line, F.lit("\r")))
        .otherwise(line)
        .alias("line"),
        open_from_unquoted.alias("opens"),
        (open_from_unquoted == open_from_quoted).alias("settles"),
    )


def _with_fields(records: DataFrame) -> DataFrame:
    def unquote(field: Column) -> Column:
        unescaped = F.replace(
            F.substring(field, 2, F.length(field) - 2), F.lit('""'), F.lit('"')
        )
        return F.when(field.like('"%"'), unescaped).otherwise(field)

    record = F.col("record")
    raw_fields = F.regexp_extract_all(
        F.concat(record, F.lit(",")), F.lit(rf"\G({_FIELD}),")
    )
    fields = F.when(record.contains('"'), F.transform(raw_fields, unquote)).otherwise(
        F.split(record, ",")
    )
    reason = (
        F.when(~F.col("header_ok") & (F.col("record_no") == 0), "foreign_header")
        .when(_is_data_record() & F.col("is_broken"), "unclosed_quote")
        .when(_is_data_record() & (F.size("fields") > len(HEADER)), "too_many_fields")
    )
    # Wrap the split in a generator so it is evaluated once rather than again in each downstream filter.
    parsed = records.withColumn("fields", F.explode(F.array(fields)))
    return parsed.select(
        "file_name",
        "header_ok",
        "record_no",
        "record",
        "fields",
        reason.alias("reason"),
    )

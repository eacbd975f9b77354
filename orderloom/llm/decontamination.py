"""Detect benchmark contamination in training documents, including items with changed numbers, names or units.

Only built-in Spark functions are used.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.llm.frames import (
    join_lookup,
    ensure_parallelism,
    pack_records,
    text_or_empty,
    unpack_records,
)
from orderloom.operators.skew import fits_in_memory, lookup
from orderloom.workspace import materialize

# Scripts without spaces between words are tokenized by character. The first group is purely phonetic.
_PHONETIC_SCRIPTS = r"\p{IsHiragana}\p{IsKatakana}ーｰ\p{IsThai}\p{IsLao}\p{IsKhmer}\p{IsMyanmar}\p{IsJavanese}\p{IsBalinese}"
_UNSPACED_SCRIPTS = _PHONETIC_SCRIPTS + r"\p{IsHan}\p{IsYi}"
_WORD = r"[\p{L}\p{M}&&[^" + _UNSPACED_SCRIPTS + "]]"
# List ASCII letters first so they skip the Unicode script lookup.
_TOKEN = rf"[a-zA-Z{_WORD}]+" + r"|\p{L}\p{M}*|\p{N}+(?:[.,]\p{N}+){0,6}|[%\p{Sc}]"

# English number words, units of measure, and pronouns that may change when a name is substituted.
_NUMBER_WORDS = """zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen
    sixteen seventeen eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety hundred thousand
    million""".split()
_UNIT_NAMES = """millimeter centimeter meter kilometer millimetre centimetre metre kilometre yard mile gram kilogram
    ounce pound ton liter litre gallon second minute hour day week month year cent dollar euro degree""".split()
_UNIT_SYMBOLS = "mm cm m km inch inches foot feet ft mg g kg oz lb lbs ml mph kph percent usd eur".split()
_UNITS = [*_UNIT_NAMES, *(f"{name}s" for name in _UNIT_NAMES), *_UNIT_SYMBOLS]
_PRONOUNS = "he him his she her hers".split()
# Common sentence-initial words that should not be treated as names when capitalized.
_SENTENCE_STARTERS = """after an and at but calculate each find for how if in it on the then there they this what when where
    which who why""".split()

# A template is an array of token codes: one of these for a typed slot, or a negative hash for a literal word.
_NUMBER, _UNIT, _NAME = 1, 2, 3
_SIGN_BIT = -(2**63)

# Maximum number of 64-bit rows in the join's bitmap prefilter, regardless of benchmark size.
_BITMAP_WORDS = 2**21

_DOCUMENT_COLUMNS = ("doc_id", "text_hash")
_ITEM_COLUMNS = ("item_id", "item_hash", "item_tokens")


def find_benchmark_matches(
    documents: DataFrame,
    benchmark: DataFrame,
    window_size: int = 8,
    min_item_tokens: int = 5,
    min_consistency: float = 0.75,
    min_coverage: float = 0.5,
    min_tokens: int = 13,
) -> DataFrame:
    """Return one row per matching pair of document and benchmark item.

    Both inputs are normalized to templates: text is lowercased, punctuation is removed, and numbers, names
    and units become typed slots. Sliding windows of `window_size` tokens are joined on their hash. A window
    that is mostly slots is extended until it contains half of `window_size` in literal words, or the whole
    item. Matches with the same relative offset form an alignment, which is valid if its slot substitutions
    are consistent: the number of distinct item values divided by the number of distinct (original,
    replacement) pairs must be at least `min_consistency`. An item matches if valid alignments cover at
    least `min_coverage` of it, or at least `min_tokens` tokens.

    The output columns are `doc_id`, `text_hash`, `item_id`, `matched_tokens`, `coverage` and
    `reparameterised`, which is true if any slot value changed. Items shorter than the window are matched
    in full. Null texts and items with fewer than `min_item_tokens` tokens never match. Duplicate rows count
    once, null IDs are preserved, and other columns are ignored. An item made up almost entirely of numbers
    or names is only matched verbatim, because its template would match any similar list.

    Scripts without spaces are tokenized by character. Phonetic characters, such as kana or Thai, count as
    half a token towards `min_item_tokens` and `min_tokens` to avoid false positives on common phrases.
    """
    item_windows = materialize(
        _build_item_windows(benchmark, window_size, min_item_tokens)
    )
    window_shapes = item_windows.select(
        F.size("wanted"), "is_whole"
    ).distinct().collect() or [(window_size, False)]
    widths = F.lit(
        sorted(
            {
                width
                for width, is_whole in window_shapes
                if is_whole or width <= window_size
            }
        )
    )
    full_item_widths = F.lit(
        sorted(width for width, is_whole in window_shapes if is_whole)
    ).cast("array<int>")
    max_width = F.lit(max(width for width, _ in window_shapes))
    texts = ensure_parallelism(documents.select("doc_id", "text")).withColumn(
        "text_hash", F.xxhash64("text")
    )
    probes = _build_windows(
        _build_templates(texts, _DOCUMENT_COLUMNS),
        window_size,
        widths,
        full_item_widths,
        max_width,
    )
    candidates = _prefilter_probes(
        probes.select(*_DOCUMENT_COLUMNS, "key", "start", "found"), item_windows
    )
    # A shuffle join first scans for hot keys to salt, so materialize the candidates to avoid tokenizing twice.
    hits = lookup(
        candidates if fits_in_memory(item_windows) else materialize(candidates),
        item_windows,
        ["key"],
        "inner",
    )

    def align_token(item_value: Column, index: Column) -> Column:
        position = F.col("item_start") + index
        is_slot = F.col("template")[index] > 0
        substitution = F.struct(
            item_value.alias("wanted"), F.col("found")[index].alias("found")
        )
        token = F.struct(position.alias("place"), _weight(item_value).alias("weight"))
        return F.struct(
            token.alias("token"), F.when(is_slot, substitution).alias("filling")
        )

    alignment_offset = (F.col("start") - F.col("item_start")).alias("distance")
    # The size of each collected set is bounded by the item's token count.
    alignments = (
        hits.select(
            *_DOCUMENT_COLUMNS,
            *_ITEM_COLUMNS,
            alignment_offset,
            F.inline(F.transform("wanted", align_token)),
        )
        .groupBy(*_DOCUMENT_COLUMNS, *_ITEM_COLUMNS, "distance")
        .agg(
            F.collect_set("token").alias("tokens"),
            F.collect_set("filling").alias("fillings"),
        )
    )
    is_consistent = F.size(
        F.array_distinct("fillings.wanted")
    ) >= min_consistency * F.size("fillings")
    is_changed = F.exists(
        "fillings", lambda substitution: substitution["wanted"] != substitution["found"]
    )
    return (
        alignments.where(is_consistent)
        .withColumn("changed", is_changed)
        .select(
            *_DOCUMENT_COLUMNS,
            *_ITEM_COLUMNS,
            "changed",
            F.explode("tokens").alias("token"),
        )
        .groupBy(*_DOCUMENT_COLUMNS, *_ITEM_COLUMNS)
        .agg(
            F.collect_set("token").alias("tokens"),
            F.bool_or("changed").alias("reparameterised"),
        )
        .withColumn("matched_tokens", F.size("tokens"))
        .withColumn("coverage", F.col("matched_tokens") / F.col("item_tokens"))
        .where(
            (F.col("coverage") >= min_coverage)
            | (_sum_weights(F.col("tokens.weight")) >= min_tokens)
        )
        .select(
            *_DOCUMENT_COLUMNS,
            "item_id",
            "matched_tokens",
            "coverage",
            "reparameterised",
        )
    )


def flag_contamination(documents: DataFrame, matches: DataFrame) -> DataFrame:
    """Return each row's `doc_id`, a `contaminated` flag and its best match from `find_benchmark_matches`.

    The best match has the highest `coverage`, with ties broken by the lowest `item_id`. Uncontaminated
    rows have a null `item_id` and coverage 0.
    """
    sortable_match = F.struct(
        -F.col("coverage"), "item_id", "coverage", "reparameterised"
    )
    best_matches = materialize(
        matches.groupBy(*_DOCUMENT_COLUMNS).agg(F.min(sortable_match).alias("best"))
    )
    document_keys = documents.select("doc_id", F.xxhash64("text").alias("text_hash"))
    return join_lookup(
        document_keys, best_matches, _DOCUMENT_COLUMNS, "left", match_nulls=True
    ).select(
        "doc_id",
        F.col("best").isNotNull().alias("contaminated"),
        "best.item_id",
        F.coalesce("best.coverage", F.lit(0.0)).alias("coverage"),
        F.coalesce("best.reparameterised", F.lit(False)).alias("reparameterised"),
    )


def drop_contaminated(documents: DataFrame, matches: DataFrame) -> DataFrame:
    """Drop documents matched by `find_benchmark_matches`, leaving the remaining rows unchanged."""
    contaminated_keys = materialize(
        matches.select(*_DOCUMENT_COLUMNS, F.lit(True).alias("leaked")).distinct()
    )
    packed_df = pack_records(
        documents, doc_id=F.col("doc_id"), text_hash=F.xxhash64("text")
    )
    return unpack_records(
        join_lookup(
            packed_df, contaminated_keys, _DOCUMENT_COLUMNS, "left", match_nulls=True
        ).where(F.col("leaked").isNull())
    )


def _build_templates(df: DataFrame, passthrough_cols: Sequence[str]) -> DataFrame:
    """Tokenize `text` into lowercase `values` and their template `codes`."""
    # Uppercasing turns ß into SS, which lowercasing does not undo.
    tokens = F.regexp_extract_all(
        F.replace(text_or_empty(), F.lit("ß"), F.lit("ss")), F.lit(_TOKEN), 0
    )
    return (
        df.select(*passthrough_cols, tokens.alias("tokens"))
        .withColumn("values", F.transform("tokens", lambda token: F.lower(token)))
        .select(
            *passthrough_cols,
            "values",
            F.zip_with("tokens", "values", _encode_token).alias("codes"),
        )
    )


def _encode_token(token: Column, value: Column) -> Column:
    word_code = F.xxhash64(value).bitwiseOR(_SIGN_BIT)
    # Fast path: the first branch handles most tokens without a regular expression.
    return (
        F.when(
            F.ascii(token).between(ord("a"), ord("z"))
            & ~value.isin(*_NUMBER_WORDS, *_UNITS, *_PRONOUNS),
            word_code,
        )
        .when(value.isin(_NUMBER_WORDS) | token.rlike(r"^\p{N}"), _NUMBER)
        .when(value.isin(_UNITS) | token.rlike(r"^[%\p{Sc}]"), _UNIT)
        .when(
            value.isin(_PRONOUNS)
            | (token.rlike(r"^\p{Lu}\p{Ll}") & ~value.isin(_SENTENCE_STARTERS)),
            _NAME,
        )
        .otherwise(word_code)
    )


def _weight(value: Column) -> Column:
    return F.when(value.rlike(f"^[{_PHONETIC_SCRIPTS}]"), 0.5).otherwise(1.0)


def _sum_weights(weights: Column) -> Column:
    return F.aggregate(weights, F.lit(0.0), lambda total, weight: total + weight)


def _explode_window_starts(templates: DataFrame) -> DataFrame:
    """Explode each template into one row per `start` position.

    `word_places` holds the positions of the literal words, and `words_before` counts those before `start`.
    """
    word_positions = F.filter(
        F.transform("codes", lambda code, pos: F.when(code < 0, pos)),
        lambda pos: pos >= 0,
    )
    after_previous_word = F.coalesce(
        F.get("word_places", F.col("words_before") - 1) + 1, F.lit(0)
    )
    boundaries = F.concat("word_places", F.array(F.size("codes")))
    # Use outer explodes so Spark does not infer a filter that would tokenize each text again.
    return (
        templates.withColumn("word_places", word_positions)
        .select("*", F.posexplode_outer(boundaries).alias("words_before", "next_word"))
        .withColumn(
            "start", F.explode_outer(F.sequence(after_previous_word, "next_word"))
        )
    )


def _build_windows(
    templates: DataFrame,
    window_size: int,
    widths: Column,
    full_item_widths: Column,
    max_width: Column,
) -> DataFrame:
    """Return one row per window of the given `widths`, with its `start`, `width`, tokens (`found`) and hash `key`.

    A window that is mostly slots would match any table of numbers or list of names, so it is keyed by its
    values. It is also extended in each direction, up to `max_width`, until it contains half of `window_size`
    in literal words, and then keyed by its template. An item with fewer literal words is matched on its full
    template (one of `full_item_widths`) if its distinct words and slot types together reach that threshold.
    """
    start = F.col("start")
    width = F.col("width")
    num_tokens = F.size("codes")
    min_words = (window_size + 1) // 2

    def get_min_width(num_words: Column | int) -> Column:
        """Return the minimum width containing `num_words` literal words, or the remaining length + 1 if none does."""
        return (
            F.coalesce(
                F.get("word_places", F.col("words_before") + num_words - 1), num_tokens
            )
            + 1
            - start
        )

    # A window extended forwards ends with a literal word, and a window extended backwards starts with one.
    min_extended = F.greatest(get_min_width(min_words), F.lit(window_size + 1))
    max_extended = F.least(
        F.when(get_min_width(1) == 1, get_min_width(min_words + 1) - 1).otherwise(
            get_min_width(min_words)
        ),
        max_width,
    )
    all_widths = F.when(
        min_extended <= max_extended,
        F.array_union(widths, F.sequence(min_extended, max_extended)),
    ).otherwise(widths)

    codes, values = (F.slice(name, start + 1, width) for name in ("codes", "values"))
    has_enough_words = width >= get_min_width(
        F.least(F.shiftright(width + 1, 1), F.lit(min_words))
    )
    may_be_full_item = (
        ~has_enough_words
        & F.array_contains(full_item_widths, width)
        & (width >= get_min_width(1))
    )
    template_key = F.when(has_enough_words | F.col("is_whole"), F.xxhash64(codes))
    verbatim_key = F.when(
        ~has_enough_words & (width <= window_size), F.xxhash64(values)
    )
    return (
        _explode_window_starts(templates)
        .withColumn("width", F.explode_outer(all_widths))
        .where(
            (start + width <= num_tokens)
            & ((width <= window_size) | (width < get_min_width(min_words + 1)))
        )
        .withColumn(
            "is_whole",
            may_be_full_item & (F.size(F.array_distinct(codes)) >= min_words),
        )
        .withColumn("key", F.explode_outer(F.array(template_key, verbatim_key)))
        .where(F.isnotnull("key"))
        .withColumn("found", values)
    )


def _build_item_windows(
    benchmark: DataFrame, window_size: int, min_item_tokens: int
) -> DataFrame:
    """Build the template and verbatim join keys for each window of each benchmark item."""
    # Add a lowercase variant, since names cannot be detected in all-lowercase or all-uppercase documents.
    case_variants = F.explode(F.array("text", F.lower("text"))).alias("text")
    items = benchmark.select(
        "item_id", F.xxhash64("text").alias("item_hash"), case_variants
    )
    templates = _build_templates(items, ["item_id", "item_hash"]).withColumn(
        "item_tokens", F.size("codes")
    )
    eligible_templates = templates.where(
        _sum_weights(F.transform("values", _weight)) >= min_item_tokens
    )
    num_tokens = F.col("item_tokens")
    verbatim_key = F.when(F.col("width") <= window_size, F.xxhash64("found")).otherwise(
        F.col("key")
    )
    return (
        _build_windows(
            eligible_templates,
            window_size,
            F.array(F.least(num_tokens, F.lit(window_size)), num_tokens),
            F.array(num_tokens),
            num_tokens,
        )
        .select(
            *_ITEM_COLUMNS,
            "is_whole",
            F.col("start").alias("item_start"),
            F.col("found").alias("wanted"),
            F.slice("codes", F.col("start") + 1, F.col("width")).alias("template"),
            F.explode(F.array("key", verbatim_key)).alias("key"),
        )
        .distinct()
    )


def _prefilter_probes(probes: DataFrame, item_windows: DataFrame) -> DataFrame:
    """Drop nearly all probes with no matching item key, using a bounded broadcast bitmap to avoid shuffling them."""
    word_index = F.pmod(F.shiftright("key", 6), F.lit(_BITMAP_WORDS))
    bit_mask = F.expr("shiftleft(1L, int(key & 63))")
    bitmap = item_windows.groupBy(word_index.alias("word")).agg(
        F.bit_or(bit_mask).alias("bits")
    )
    is_bit_set = (word_index == F.col("word")) & (
        F.col("bits").bitwiseAND(bit_mask) != 0
    )
    return probes.join(F.broadcast(bitmap), is_bit_set).select(*probes.columns)

"""An exact edit-distance similarity join that avoids a cross join.

If a name is split into d + 1 segments, d edits leave at least one intact, so a similar text
contains that segment at nearly the same position (Pass-Join; Li, Deng, Wang and Feng, 2011).
Names are bucketed by segment, and texts probe those buckets in an equi-join.

Common suffixes such as ' Provisions Ltd' would put a large share of all names in one bucket.
Oversized buckets are split before joining: the shared segment is removed from both names
and texts, which preserves matches, and the remainders are segmented again.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.operators.columns import union_sources
from orderloom.operators.skew import lookup, repartition_if_small
from orderloom.workspace import Workspace

# Buckets with more names than this are split further. Affects performance only, not results.
MAX_NAMES_PER_BUCKET = 256


def find_similar_pairs(
    texts: DataFrame,
    names: DataFrame,
    max_distance: int,
    max_bucket_size: int = MAX_NAMES_PER_BUCKET,
) -> DataFrame:
    """Return every (`text`, `name`) pair within `max_distance` edits, with its `distance`.

    Each input must have a single column of distinct strings, and is read several times.
    """
    workspace = Workspace(names.sparkSession)
    length = F.length("value")
    # `size` is the remainder length of the names that a row should be compared with.
    index = _init_buckets(names.toDF("value").withColumn("size", length))
    candidate_lengths = F.sequence(
        F.greatest(length - max_distance, F.lit(0)), length + max_distance
    )
    probes = _init_buckets(
        repartition_if_small(texts.toDF("value"), "value").withColumn(
            "size", F.explode(candidate_lengths)
        )
    )

    candidates = []
    while True:
        index, probes = _explode_segments(
            index, max_distance, shifted=False
        ), _explode_segments(probes, max_distance, shifted=True)
        # Once fewer characters than segments remain, a bucket's names differ only in those and are all within `max_distance`.
        splittable = index.where(F.col("size") > max_distance).groupBy("bucket").count()
        oversized_buckets = workspace.materialize(
            splittable.where(F.col("count") > max_bucket_size).select("bucket")
        )
        indexed_names = index.selectExpr("bucket", "value AS name", "rest AS name_rest")
        joinable_names = lookup(
            indexed_names, oversized_buckets, ["bucket"], "left_anti"
        )
        candidates.append(
            lookup(
                probes.selectExpr("bucket", "value AS text", "rest"),
                joinable_names,
                ["bucket"],
                "inner",
            )
        )
        if oversized_buckets.isEmpty():
            break
        index, probes = (
            workspace.materialize(
                lookup(side, oversized_buckets, ["bucket"], "left_semi")
            )
            for side in (index, probes)
        )

    # Prefilter on the shorter remainders: a matching pair's remainders are just as similar in at least one shared bucket.
    prefiltered = union_sources(candidates).where(
        F.levenshtein("rest", "name_rest", max_distance) >= 0
    )
    # Wrap the distance in a generator so that its filter is not pushed down below `distinct`.
    distance = F.explode(F.array(F.levenshtein("text", "name", max_distance)))
    return (
        prefiltered.select("text", "name")
        .distinct()
        .withColumn("distance", distance)
        .where(F.col("distance") >= 0)
    )


def find_match_candidates(
    texts: DataFrame, names: DataFrame, max_distance: int
) -> DataFrame:
    """Pair each text with its exact match only, falling back to `find_similar_pairs` if it has none."""
    texts = texts.toDF("text")
    names = names.toDF("name")
    is_exact_match = F.col("text") == F.col("name")
    unmatched_texts = Workspace(names.sparkSession).materialize(
        texts.join(names, is_exact_match, "left_anti")
    )
    exact_matches = texts.join(names, is_exact_match).withColumn("distance", F.lit(0))
    return exact_matches.unionByName(
        find_similar_pairs(unmatched_texts, names, max_distance)
    )


def _init_buckets(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {"rest": F.col("value"), "bucket": F.col("size").cast("long")}
    )


def _explode_segments(df: DataFrame, max_distance: int, shifted: bool) -> DataFrame:
    """Emit one row per segment and candidate position, with that segment removed from `rest`."""
    num_segments = max_distance + 1
    # Some intact segment i has at most i edits before it and at most d - i after it.
    positions = [
        F.struct(F.lit(segment).alias("part"), F.lit(shift).alias("shift"))
        for segment in range(num_segments)
        for shift in (range(-segment, segment + 1) if shifted else [0])
    ]
    segment, shift, size, remainder = map(F.col, ("part", "shift", "size", "rest"))
    offset = (size * segment / num_segments).cast("int")
    start = offset + shift
    width = (size * (segment + 1) / num_segments).cast("int") - offset
    is_feasible = (
        F.abs(F.length(remainder) - size - shift) <= max_distance - segment
    ) & (start >= 0)
    return (
        df.select("*", F.inline(F.array(*positions)))
        .where(is_feasible & (start + width <= F.length(remainder)))
        .select(
            "value",
            (size - width).alias("size"),
            F.overlay(remainder, F.lit(""), start + 1, width).alias("rest"),
            F.xxhash64(
                "bucket", segment, F.substring(remainder, start + 1, width)
            ).alias("bucket"),
        )
    )

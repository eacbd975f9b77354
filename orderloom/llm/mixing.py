"""Temperature mixing: flatten the token distribution across sources, then sample a mixture with the new weights."""

import math
from collections.abc import Callable

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderloom.llm.draws import assign_unique_random_keys
from orderloom.llm.frames import WORD, join_lookup, text_or_empty, unpack_records
from orderloom.operators.ordered_groups import OrderedGroups
from orderloom.workspace import materialize

_BISECTION_ITERATIONS = 60


def estimate_token_count() -> Column:
    """Estimate the token count of `text` as its word count plus one end-of-text token."""
    return F.regexp_count(text_or_empty(), F.lit(WORD)) + 1


def temperature_weights(
    sources: DataFrame, target_entropy: float, max_epochs: float, budget: float
) -> DataFrame:
    """Add the shared `exponent` and each source's `weight` and token `quota`, computed from `tokens`.

    Weights are proportional to `tokens ** exponent`: 1 keeps the original proportions and 0 makes them
    uniform. Bisection finds the largest exponent whose entropy is at least `target_entropy` times the
    uniform entropy, then increases it until no source exceeds `max_epochs` epochs. The quotas
    sum to `budget` times the total token count.
    """
    if not 0 <= target_entropy <= 1 or not 0 < budget <= max_epochs:
        raise ValueError(
            "target_entropy must be between 0 and 1, and budget above 0 and at most max_epochs"
        )
    # Safe to collect: N tokens allow fewer than sqrt(2N) distinct totals, regardless of the number of sources.
    histogram = sources.groupBy("tokens").count().toArrow().sort_by("tokens")
    sizes, counts = (
        column.to_numpy().astype(float) if len(histogram) else np.ones(1)
        for column in histogram.columns
    )
    token_budget = budget * (sizes @ counts)

    def compute_weights(exponent: float) -> np.ndarray:
        return sizes**exponent / (sizes**exponent @ counts)

    def is_below_target_entropy(exponent: float) -> bool:
        weights = compute_weights(exponent)
        return -(weights * np.log(weights)) @ counts < target_entropy * math.log(
            counts.sum()
        )

    def is_within_max_epochs(exponent: float) -> bool:
        return (token_budget * compute_weights(exponent) / sizes).max() <= max_epochs

    exponent = max(
        _bisect_exponent(is_below_target_entropy),
        _bisect_exponent(is_within_max_epochs),
    )
    weight = F.pow("tokens", F.lit(exponent)) / float(sizes**exponent @ counts)
    quota = F.round(weight * float(token_budget)).cast("long")
    return sources.withColumns(
        {"exponent": F.lit(exponent), "weight": weight, "quota": quota}
    )


def mix_sources(
    documents: DataFrame,
    target_entropy: float = 0.98,
    max_epochs: float = 4.0,
    budget: float = 1.0,
    tokens: Column | None = None,
    block_tokens: int = 2**16,
    seed: int = 0,
    annotate: bool = True,
) -> DataFrame:
    """Resample `documents` so that each `source` meets its quota from `temperature_weights`.

    Each source is hashed into blocks of about `block_tokens`. Every `epoch` (zero-based) reads the
    blocks in a new seeded order until the source's quota is met to within half a document. No row
    repeats until every row of its source has been used. `progress`, between 0 and 1, is the row's relative
    position within the quota, so sorting by it interleaves the sources evenly. `source_weight` is the
    target weight. These three columns are added if `annotate` is set, overwriting any of the same name.

    `tokens` defaults to `estimate_token_count`. Every row counts as at least one token, even with null text.
    Rows with a null source form one source. Duplicate rows and rows with a null id are assigned to blocks as usual.
    """
    records, sizes = assign_unique_random_keys(
        documents,
        F.xxhash64(F.lit(seed), "doc_id", "text"),
        # Wrap in a struct to make the join key null-safe.
        source=F.struct("source"),
        size=F.greatest(
            (estimate_token_count() if tokens is None else tokens).cast("long"),
            F.lit(1),
        ),
    )
    source_totals = materialize(
        sizes.groupBy("source").agg(F.sum("size").alias("tokens"))
    )
    source_weights = temperature_weights(
        source_totals, target_entropy, max_epochs, budget
    )

    def assign_blocks(df: DataFrame) -> DataFrame:
        block = F.pmod("draw", F.ceil(F.col("tokens") / block_tokens))
        return join_lookup(df, source_weights, ["source"]).withColumn("block", block)

    blocks = (
        assign_blocks(sizes)
        .groupBy("source", "block", "tokens", "quota")
        .agg(F.sum("size").alias("size"))
    )
    window = (
        Window.partitionBy("source", "block")
        .orderBy("draw", "size")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    with_midpoints = assign_blocks(records).withColumn(
        "middle", F.sum("size").over(window) - F.col("size") / 2
    )
    scheduled = with_midpoints.join(
        _schedule_blocks(blocks, seed), ["source", "block"]
    ).withColumns(
        {
            "source_weight": F.col("weight"),
            "progress": F.try_divide(F.col("start") + F.col("middle"), F.col("quota")),
        }
    )
    annotation_columns = ("source_weight", "epoch", "progress") if annotate else ()
    return unpack_records(scheduled.where(F.col("progress") < 1), *annotation_columns)


def _bisect_exponent(predicate: Callable[[float], bool]) -> float:
    """Return the smallest exponent in [0, 1] that satisfies the monotonic `predicate`, or 1 if none does."""
    low, high = 0.0, 1.0
    for _ in range(_BISECTION_ITERATIONS):
        mid = (low + high) / 2
        low, high = (low, mid) if predicate(mid) else (mid, high)
    return high


def _schedule_blocks(blocks: DataFrame, seed: int) -> DataFrame:
    """Return the `epoch` and `start` token offset of each block read that starts within its source's quota."""
    epochs = F.sequence(F.lit(0), F.expr("int(greatest(quota - 1, 0) div tokens)"))
    block_epochs = blocks.withColumn("epoch", F.explode(epochs))
    shuffled = materialize(
        block_epochs.withColumn(
            "rank", F.xxhash64(F.lit(seed), "source", "epoch", "block")
        )
    )
    ordered = OrderedGroups.of(shuffled, ["source"], ["epoch", "rank", "block"])
    offsets = (
        ordered.with_running_total("end", F.col("size"))
        .rows()
        .withColumn("start", F.col("end") - F.col("size"))
    )
    return offsets.where(F.col("start") < F.col("quota")).select(
        "source", "block", "epoch", "start"
    )

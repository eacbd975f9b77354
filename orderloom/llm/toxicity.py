"""A linear classifier on character n-grams scaled by naive Bayes log-count ratios (Wang and Manning, 2012)."""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import groupby
from operator import add, itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from orderloom.llm import arrays, lbfgs
from orderloom.llm.frames import (
    join_lookup,
    ensure_parallelism,
    prefer_small_arrow_batches,
    text_or_empty,
)
from orderloom.operators.skew import estimate_size_bytes, fits_in_memory
from orderloom.workspace import Workspace

_NGRAM_LENGTHS = (4, 6, 8)
_FEATURE_BITS = 22
# Counts travel in this many slices of the feature space, not one row per n-gram.
_SLABS = 64
_CHUNK_BYTES = 2**17
_COUNTED_BYTES_PER_TASK = 2**30
_GRADIENTS_PER_SUM = 8
# The chi-squared value that chance exceeds once in a thousand times.
_MIN_G_STATISTIC = 10.83
# The 32-bit FNV prime, and 2**32 divided by the golden ratio.
_ROLLING_HASH_MULTIPLIER = np.uint32(0x01000193)
_HASH_MIX_MULTIPLIER = np.uint32(0x9E3779B1)


@dataclass(frozen=True)
class ToxicityModel:
    """A text's log-odds: `intercept` plus the `weights` of those hashed n-grams in `features` that it holds."""

    features: np.ndarray
    weights: np.ndarray
    intercept: float

    def score(self, text: Column) -> Column:
        """The probability that the whole text is toxic. Null and empty texts get that of the intercept."""

        @F.arrow_udf("double")
        def toxicity(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
            is_known = _feature_mask(self.features)
            for texts in columns:
                chunks = arrays.iter_chunks(
                    [pa.record_batch({"text": texts})], "text", _CHUNK_BYTES
                )
                yield pa.array(
                    np.concatenate(
                        [
                            [],
                            *(
                                self._probabilities(chunk[0], is_known)
                                for chunk in chunks
                            ),
                        ]
                    )
                )

        return toxicity(F.coalesce(text, F.lit("")))

    def _probabilities(self, texts: pa.Array, is_known: np.ndarray) -> np.ndarray:
        rows, features = _ngram_sets(texts, is_known)
        sums = np.bincount(
            rows, self.weights[np.searchsorted(self.features, features)], len(texts)
        )
        return (1 + np.tanh((sums + self.intercept) / 2)) / 2


def train_toxicity_model(
    documents: DataFrame, labels: DataFrame, penalty: float = 1.0, iterations: int = 40
) -> ToxicityModel:
    """Learn from all `documents` whose `doc_id` has a `toxic` label of 0 or 1 in `labels`. Only texts are features.

    Every n-gram is counted once per distinct text and class. All that differ between the classes beyond
    chance are scaled by the log of the ratio of their two rates; the hash space alone bounds their number.
    A logistic regression with an L2 `penalty` is then fitted to them, each step a pass over all examples.

    Null ids and labels are skipped, a null text is empty, and an id with both labels is toxic. Copies of
    a text count once per class, and other columns are ignored. Without examples of both classes, or without
    a telling n-gram, every text gets the smoothed share of toxic labels: a quarter if there are none.
    """
    prefer_small_arrow_batches(documents.sparkSession)
    with Workspace(documents.sparkSession) as workspace:
        known = labels.where(F.col("toxic").isin(0, 1)).groupBy(
            F.col("doc_id").cast("long").alias("doc_id")
        )
        classes = workspace.materialize(
            known.agg(F.max("toxic").cast("int").alias("label"))
        )
        texts = ensure_parallelism(
            documents.select(
                F.col("doc_id").cast("long"), text_or_empty().alias("text")
            )
        )
        examples = _deduplicate_examples(
            join_lookup(texts, classes, ["doc_id"]).select("label", "text"), workspace
        )
        clean, toxic = examples.agg(
            *(F.count_if(F.col("label") == label) for label in (0, 1))
        ).first()
        features, ratios = _log_count_ratios(
            examples.coalesce(max_counting_tasks(texts)), clean, toxic
        )
        if not len(features):
            return ToxicityModel(
                features, ratios, math.log((toxic + 0.5) / (clean + 1.5))
            )
        layout = "labels binary, lengths binary, gaps binary, far_gaps binary"
        chunks = workspace.materialize(
            examples.mapInArrow(partial(_pack_chunks, features), layout)
        )
        return ToxicityModel(
            features,
            *_fit(chunks, ratios, math.log(toxic / clean), penalty, iterations),
        )


def drop_toxic(
    documents: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """The rows of `documents`, unchanged, whose text scores below `threshold`."""
    return documents.where(model.score(F.col("text")) < threshold)


def max_counting_tasks(texts: DataFrame) -> int:
    """The most tasks that count the n-grams of `texts`: one per core, or one per gigabyte if that is more.

    Each reports a whole table of counts, so few are better, but a lost task has to read its share again.
    """
    by_size = min(
        math.ceil(estimate_size_bytes(texts) / _COUNTED_BYTES_PER_TASK),
        np.iinfo(np.int32).max,
    )
    return max(texts.sparkSession.sparkContext.defaultParallelism, by_size)


def _deduplicate_examples(examples: DataFrame, workspace: Workspace) -> DataFrame:
    """Each pair of `label` and `text` once. Only texts whose hash recurs are shuffled to be compared."""
    hashed = examples.withColumn("digest", F.xxhash64("label", "text"))
    recurring = workspace.materialize(
        hashed.groupBy("digest").count().where(F.col("count") > 1)
    )
    if recurring.isEmpty():
        return examples
    marked = join_lookup(hashed, recurring, ["digest"], "left")
    copied = workspace.materialize(
        marked.where(F.isnotnull("count")).select("label", "text").distinct()
    )
    return marked.where(F.isnull("count")).select("label", "text").unionByName(copied)


def _ngram_sets(
    texts: pa.Array, is_wanted: np.ndarray | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Distinct, sorted pairs of a text's number and a hashed n-gram of it, in lower case between two spaces."""
    padded = [
        f" {text.decode(errors='replace').lower()} "
        for text in texts.cast(pa.large_binary()).to_pylist()
    ]
    rolled = characters = np.frombuffer("".join(padded).encode("utf-32-le"), np.uint32)
    owner = arrays.parent_indices(np.array(list(map(len, padded))))
    pairs = []
    for length in range(2, max(_NGRAM_LENGTHS) + 1):
        rolled = rolled[:-1] * _ROLLING_HASH_MULTIPLIER + characters[length - 1 :]
        if length in _NGRAM_LENGTHS:
            features = (rolled * _HASH_MIX_MULTIPLIER) >> (32 - _FEATURE_BITS)
            starts = (
                slice(len(features))
                if is_wanted is None
                else np.flatnonzero(is_wanted.take(features))
            )
            in_one_text = owner[starts] == owner[length - 1 :][starts]
            pairs.append(
                (owner[starts] << _FEATURE_BITS | features[starts])[in_one_text]
            )
    ordered = np.sort(np.concatenate(pairs))
    distinct = ordered[arrays.changes(ordered)]
    return distinct >> _FEATURE_BITS, distinct & (2**_FEATURE_BITS - 1)


def _feature_mask(features: np.ndarray) -> np.ndarray:
    is_member = np.zeros(2**_FEATURE_BITS, bool)
    is_member[features] = True
    return is_member


def _log_count_ratios(
    examples: DataFrame, clean: int, toxic: int
) -> tuple[np.ndarray, np.ndarray]:
    """The telling features, sorted, and their ratios."""
    if not clean or not toxic:
        return np.empty(0, np.int64), np.empty(0)
    counts = examples.mapInArrow(
        _count_ngrams, "slab bigint, cells array<int>, counts array<int>"
    )
    slabs = counts.repartition("slab").sortWithinPartitions("slab")
    rated = slabs.mapInArrow(
        partial(_score_ngrams, clean, toxic), "feature bigint, ratio double"
    )
    telling = rated.toArrow().sort_by("feature")
    return telling["feature"].to_numpy(), telling["ratio"].to_numpy()


def _count_ngrams(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Documents per cell, where a feature has two cells next to each other: clean and toxic."""
    counts = np.zeros(2 * 2**_FEATURE_BITS, np.int32)
    for chunk in arrays.iter_chunks(batches, "text", _CHUNK_BYTES):
        rows, features = _ngram_sets(chunk["text"])
        np.add.at(counts, 2 * features + chunk["label"].to_numpy()[rows], np.int32(1))
    for number, slab in enumerate(counts.reshape(_SLABS, -1)):
        cells = np.flatnonzero(slab).astype(np.int32)
        yield pa.record_batch(
            {"slab": [number], "cells": [cells], "counts": [slab[cells]]}
        )


def _score_ngrams(
    clean: int, toxic: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    sizes = np.array([clean, toxic])
    slab_features = 2**_FEATURE_BITS // _SLABS
    shares = sizes / sizes.sum()
    parts = (
        part
        for batch in batches
        for part in zip(batch["slab"].to_pylist(), batch["cells"], batch["counts"])
    )
    for slab, of_slab in groupby(parts, itemgetter(0)):
        totals = np.zeros((slab_features, 2))
        for _, cells, counts in of_slab:
            totals.reshape(-1)[cells.values.to_numpy()] += counts.values.to_numpy()
        seen = np.flatnonzero(totals[:, 0] + totals[:, 1])
        present = totals[seen]
        evidence = _g_statistic(present, shares) + _g_statistic(sizes - present, shares)
        rates = np.log((present + shares) / sizes)
        rated = {
            "feature": slab * slab_features + seen,
            "ratio": rates[:, 1] - rates[:, 0],
        }
        yield pa.record_batch(rated).filter(evidence >= _MIN_G_STATISTIC)


def _g_statistic(observed: np.ndarray, shares: np.ndarray) -> np.ndarray:
    """How far each row of counts is from being split in these shares."""
    expected = np.maximum(observed.sum(axis=1, keepdims=True), 1) * shares
    return 2 * (observed * np.log(np.maximum(observed, 1) / expected)).sum(axis=1)


def _pack_chunks(
    features: np.ndarray, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """A row for each chunk of examples, with the places of their n-grams in `features`.

    A place is stored as its gap to the one before, in a byte where a sparse vector takes twelve.
    A gap that does not fit is stored as 0 and listed in `far_gaps`.
    """
    is_known = _feature_mask(features)
    for chunk in arrays.iter_chunks(batches, "text", _CHUNK_BYTES):
        rows, found = _ngram_sets(chunk["text"], is_known)
        gaps = np.diff(np.searchsorted(features, found), prepend=0)
        is_far = (gaps < 1) | (gaps > 255)
        parts = {
            "labels": chunk["label"].to_numpy().astype(np.uint8),
            "lengths": np.bincount(rows, minlength=len(chunk)).astype("<i4"),
            "gaps": np.where(is_far, 0, gaps).astype(np.uint8),
            "far_gaps": gaps[is_far].astype("<i4"),
        }
        yield pa.record_batch({name: [part.tobytes()] for name, part in parts.items()})


def _fit(
    chunks: DataFrame,
    ratios: np.ndarray,
    log_odds: float,
    penalty: float,
    iterations: int,
) -> tuple[np.ndarray, float]:
    """Weights and intercept. The penalty is on the weights as multiples of their `ratios`, and spares the intercept."""
    rows = chunks.coalesce(max_counting_tasks(chunks)).rdd
    depth = max(1, math.ceil(math.log(rows.getNumPartitions(), _GRADIENTS_PER_SUM)))
    scales = np.append(ratios, 1)
    penalties = np.append(np.full(len(ratios), penalty), 0)
    # Few examples are summed sooner than a job is started.
    collected = chunks.collect() if fits_in_memory(chunks) else None

    def summed(weights: np.ndarray) -> np.ndarray:
        if collected is not None:
            return _log_loss(weights, collected)
        shared = rows.context.broadcast(weights)
        sums = rows.mapPartitions(
            lambda part: [_log_loss(shared.value, part)]
        ).treeReduce(add, depth)
        shared.destroy()
        return sums

    def penalised_loss(point: np.ndarray) -> tuple[float, np.ndarray]:
        sums = summed(point * scales)
        return sums[0] + penalties @ point**2 / 2, sums[1:] * scales + penalties * point

    fitted = (
        lbfgs.minimize(
            penalised_loss, np.append(np.zeros(len(ratios)), log_odds), iterations
        )
        * scales
    )
    return fitted[:-1], float(fitted[-1])


def _log_loss(weights: np.ndarray, chunks: Iterable[Row]) -> np.ndarray:
    """The loss of the examples in these chunks, followed by its gradient. The last weight is the intercept."""
    loss, gradient = 0.0, np.zeros(len(weights))
    for chunk in chunks:
        labels = np.frombuffer(chunk.labels, np.uint8)
        lengths = np.frombuffer(chunk.lengths, "<i4")
        near_gaps = np.frombuffer(chunk.gaps, np.uint8)
        gaps = near_gaps.astype(np.int64)
        gaps[near_gaps == 0] = np.frombuffer(chunk.far_gaps, "<i4")
        places = np.cumsum(gaps, out=gaps)
        filled = np.flatnonzero(lengths)
        log_odds = np.full(len(labels), weights[-1])
        log_odds[filled] += np.add.reduceat(
            weights.take(places), arrays.lengths_to_offsets(lengths)[filled]
        )
        errors = (1 + np.tanh(log_odds / 2)) / 2 - labels
        loss += (np.logaddexp(0, log_odds) - labels * log_odds).sum()
        np.add.at(gradient, places, np.repeat(errors, lengths))
        gradient[-1] += errors.sum()
    return np.append(loss, gradient)

"""Exact substring deduplication using suffix arrays over partitions of the corpus.

A whole corpus is too large to suffix-sort in one task. Identical windows share a minimizer, so
the corpus is segmented by minimizer and each task sorts the segments for a subset of the keys.
Only first occurrences are tracked, so even a passage found in a third of all documents takes
just one row after the first shuffle. All later occurrences are removed.
"""

from collections.abc import Iterable, Iterator
from functools import partial, reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from orderloom.llm import arrays
from orderloom.llm.frames import join_lookup, ensure_parallelism, deduplicate_by_doc_id
from orderloom.llm.minimizers import Segments, split_into_segments
from orderloom.llm.suffix_array import common_prefixes, suffix_array
from orderloom.operators.skew import choose_partition_count
from orderloom.session import setting
from orderloom.workspace import Workspace, materialize

_CHUNK_BYTES = 2**17
_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# A run of consecutive windows is packed into one integer: start offset * _RUN_BASE + window count.
_RUN_BASE = 2**32
_SEGMENT_SCHEMA = (
    "key bigint, content binary, periodic boolean, doc_id bigint, start bigint"
)
_SPAN_TYPE = pa.struct({"start": pa.int64(), "end": pa.int64()})
_CLEANED_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "n_bytes": pa.int64(),
        "removed": pa.list_(_SPAN_TYPE),
        "kept": pa.binary(),
    }
)


def remove_repeated_passages(
    documents: DataFrame, window: int = 100, segments_per_key: int = 4096
) -> DataFrame:
    """Remove every substring of `window` bytes that also occurs earlier in the corpus.

    Occurrences are ordered by `doc_id`, then by start offset. Substrings are matched against the original
    input and never cross documents. The output columns are `doc_id`, `n_bytes`, the maximal `removed`
    spans of the UTF-8 text and the `kept` bytes, which may start or end inside a multi-byte character.

    A minimizer with more than `segments_per_key` distinct segments is split using longer minimizers,
    up to the full window. This bounds how much a task sorts at once and does not affect the result.

    Null text is treated as empty. Rows with a null id are dropped, duplicate ids keep only the
    lexicographically greatest text, and other columns are ignored.
    """
    if window < 1 or segments_per_key < 1:
        raise ValueError("window and segments_per_key must be positive")
    texts = deduplicate_by_doc_id(documents)
    spark = documents.sparkSession
    num_partitions = choose_partition_count(texts)
    core, *longer_cores = sorted(
        {window // 3, window * 2 // 3, window * 9 // 10, window} - {0}
    )

    def collect_runs_by_doc(runs: DataFrame, output_col: str) -> DataFrame:
        return materialize(
            runs.repartition(num_partitions, "doc_id")
            .groupBy("doc_id")
            .agg(F.collect_list("run").alias(output_col))
        )

    # Each step is materialized, so its shuffle files can be cleaned up before the next step writes its own.
    with Workspace(spark) as workspace, setting(
        spark, _SHUFFLE_CLEANUP_SETTING, "true"
    ):
        singleton_runs_by_doc = collect_runs_by_doc(
            _find_singleton_runs(texts, window, core), "lone"
        )
        with_singletons = texts.repartition(num_partitions, "doc_id").join(
            singleton_runs_by_doc, "doc_id", "left"
        )
        shared_segments = with_singletons.mapInArrow(
            partial(_emit_shared_segments, window, core), _SEGMENT_SCHEMA
        )
        segments = _split_hot_keys(
            shared_segments, window, longer_cores, segments_per_key, workspace
        )
        sorted_segments = segments.repartition(
            num_partitions, "key"
        ).sortWithinPartitions("key", "doc_id", "start")
        first_runs = sorted_segments.mapInArrow(
            partial(_find_first_runs, window), "doc_id bigint, run bigint"
        )
        first_runs_by_doc = collect_runs_by_doc(first_runs, "first")
    return with_singletons.join(first_runs_by_doc, "doc_id", "left").mapInArrow(
        partial(_remove_repeated_spans, window), from_arrow_schema(_CLEANED_SCHEMA)
    )


def _find_singleton_runs(texts: DataFrame, window: int, core: int) -> DataFrame:
    """Find non-periodic segments with a unique minimizer. They cannot repeat, so their content is not shuffled."""
    keys = ensure_parallelism(texts).mapInArrow(
        partial(_emit_segment_keys, window, core),
        "key bigint, doc_id bigint, run bigint",
    )
    key_counts = keys.groupBy("key").agg(
        F.count("*").alias("uses"),
        *(F.min(name).alias(name) for name in ("doc_id", "run"))
    )
    return key_counts.where((F.col("uses") == 1) & F.col("run").isNotNull()).select(
        "doc_id", "run"
    )


def _split_hot_keys(
    segments: DataFrame,
    window: int,
    cores: list[int],
    segments_per_key: int,
    workspace: Workspace,
) -> DataFrame:
    """Keep the first occurrence of each segment, resegmenting hot keys with each minimizer length in `cores`."""

    def deduplicate_segments(df: DataFrame) -> DataFrame:
        first_occurrence = F.min(F.struct("doc_id", "start", "periodic")).alias("place")
        return workspace.materialize(
            df.groupBy("key", "content")
            .agg(first_occurrence)
            .select("key", "content", "place.*")
        )

    completed = []
    pending = deduplicate_segments(segments)
    for core in cores:
        hot_keys = workspace.materialize(
            pending.groupBy("key").count().where(F.col("count") > segments_per_key)
        )
        if hot_keys.isEmpty():
            break
        flagged = join_lookup(pending, hot_keys, ["key"], "left")
        completed.append(flagged.where(F.col("count").isNull()).drop("count"))
        pending = deduplicate_segments(
            flagged.dropna(subset="count").mapInArrow(
                partial(_resegment, window, core), _SEGMENT_SCHEMA
            )
        )
    return reduce(DataFrame.unionByName, completed, pending)


def _emit_segment_keys(
    window: int, core: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for chunk in arrays.iter_chunks(batches, "text", _CHUNK_BYTES):
        segments = split_into_segments(
            *arrays.flatten_strings(chunk["text"]), window, core
        )
        runs = pa.array(
            segments.start * _RUN_BASE + segments.count, mask=segments.periodic
        )
        yield pa.record_batch(
            {
                "key": segments.key,
                "doc_id": chunk["doc_id"].take(segments.text),
                "run": runs,
            }
        )


def _emit_shared_segments(
    window: int, core: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for chunk in arrays.iter_chunks(batches, "text", _CHUNK_BYTES):
        data, offsets = arrays.flatten_strings(chunk["text"])
        singleton_runs, singleton_offsets = arrays.flatten_lists(chunk["lone"])
        is_shared = np.ones(len(data), bool)
        is_shared[
            np.repeat(offsets[:-1], np.diff(singleton_offsets))
            + singleton_runs // _RUN_BASE
        ] = False
        segments = split_into_segments(data, offsets, window, core)
        segments = segments.where(is_shared[offsets[segments.text] + segments.start])
        yield _build_segment_batch(
            chunk, segments, segments.contents(data, offsets, window), segments.start
        )


def _resegment(
    window: int, core: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for chunk in arrays.iter_chunks(batches, "content", _CHUNK_BYTES):
        data, offsets = arrays.flatten_strings(chunk["content"])
        segments = split_into_segments(data, offsets, window, core)
        starts = chunk["start"].to_numpy()[segments.text] + segments.start
        yield _build_segment_batch(
            chunk, segments, segments.contents(data, offsets, window), starts
        )


def _build_segment_batch(
    chunk: pa.RecordBatch, segments: Segments, contents: pa.Array, starts: np.ndarray
) -> pa.RecordBatch:
    columns = [
        segments.key,
        contents,
        segments.periodic,
        chunk["doc_id"].take(segments.text),
        starts,
    ]
    return pa.record_batch(
        columns, names=["key", "content", "periodic", "doc_id", "start"]
    )


def _find_first_runs(
    window: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield runs of first-occurrence windows from segments sorted by `key`, `doc_id` and `start`."""
    for batch in arrays.rebatch_by_key(batches, "key"):
        group_sizes = np.diff(arrays.run_offsets(batch["key"].to_numpy()))
        is_candidate = np.repeat(group_sizes > 1, group_sizes) | batch[
            "periodic"
        ].to_numpy(zero_copy_only=False)
        # If a key has a single, non-periodic segment, all of its windows are first occurrences.
        singletons = batch.filter(~is_candidate)
        candidates = batch.filter(is_candidate)
        window_counts = (
            np.diff(arrays.flatten_strings(singletons["content"])[1]) - window + 1
        )
        yield pa.record_batch(
            {
                "doc_id": singletons["doc_id"],
                "run": singletons["start"].to_numpy() * _RUN_BASE + window_counts,
            }
        )
        for block in arrays.rebatch_by_key(
            arrays.iter_chunks([candidates], "content", _CHUNK_BYTES), "key"
        ):
            yield _first_runs_in_block(block, window)


def _first_runs_in_block(block: pa.RecordBatch, window: int) -> pa.RecordBatch:
    data, offsets = arrays.flatten_strings(block["content"])
    segment_ids = arrays.parent_indices(np.diff(offsets))
    suffixes = suffix_array(data, window)
    suffixes = suffixes[suffixes + window <= offsets[segment_ids[suffixes] + 1]]
    # Identical windows are now adjacent. They share a key, so the first in the block is the first in the corpus.
    first_positions = np.sort(
        np.minimum.reduceat(
            suffixes, np.flatnonzero(common_prefixes(data, suffixes, window) < window)
        )
    )
    run_offsets = arrays.run_offsets(
        first_positions - np.arange(len(first_positions)) + segment_ids[first_positions]
    )
    run_starts = first_positions[run_offsets[:-1]]
    starts_in_doc = (
        block["start"].to_numpy()[segment_ids[run_starts]]
        + run_starts
        - offsets[segment_ids[run_starts]]
    )
    return pa.record_batch(
        {
            "doc_id": block["doc_id"].take(segment_ids[run_starts]),
            "run": starts_in_doc * _RUN_BASE + np.diff(run_offsets),
        }
    )


def _remove_repeated_spans(
    window: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for chunk in arrays.iter_chunks(batches, "text", 8 * _CHUNK_BYTES):
        texts = chunk["text"].cast(pa.large_binary()).to_pylist()
        removed_spans, cleaned_texts = [], []
        for text, singleton_runs, first_runs in zip(
            texts, _iter_lists(chunk["lone"]), _iter_lists(chunk["first"])
        ):
            boundaries = _repeated_span_boundaries(
                np.concatenate([singleton_runs, first_runs]), len(text), window
            )
            removed_spans.append(list(zip(boundaries[::2], boundaries[1::2])))
            cleaned_texts.append(
                b"".join(
                    text[start:end]
                    for start, end in zip(
                        [0, *boundaries[1::2]], [*boundaries[::2], len(text)]
                    )
                )
            )
        yield pa.record_batch(
            [chunk["doc_id"], list(map(len, texts)), removed_spans, cleaned_texts],
            schema=_CLEANED_SCHEMA,
        )


def _iter_lists(column: pa.Array) -> Iterator[np.ndarray]:
    values, offsets = arrays.flatten_lists(column)
    return (values[start:end] for start, end in pairwise(offsets.tolist()))


def _repeated_span_boundaries(
    first_runs: np.ndarray, text_length: int, window: int
) -> list[int]:
    """Return the merged spans covered by windows outside `first_runs`, as a flat `[start, end, ...]` list."""
    starts, counts = np.divmod(np.sort(first_runs), _RUN_BASE)
    gap_starts = np.concatenate([[0], starts + counts])
    gap_ends = np.concatenate([starts, [text_length - window + 1]])
    is_gap = gap_starts < gap_ends
    boundaries = []
    for start, end in zip(gap_starts[is_gap].tolist(), gap_ends[is_gap].tolist()):
        if boundaries and start <= boundaries[-1]:
            boundaries[-1] = end + window - 1
        else:
            boundaries += [start, end + window - 1]
    return boundaries

"""Near-duplicate detection: SuperMinHash LSH candidates, exact Jaccard verification and union-find clustering.

Candidate pairs are never materialized. Documents in an LSH bucket are compared within tiles of bounded
size, and each tile emits only enough edges to connect the components it finds.
"""

import hashlib
from collections.abc import Iterable, Iterator
from fractions import Fraction
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.llm import arrays
from orderloom.llm.frames import (
    join_lookup,
    ensure_parallelism,
    deduplicate_by_doc_id,
    pack_records,
    prefer_small_arrow_batches,
    text_or_empty,
    unpack_records,
)
from orderloom.llm.superminhash import (
    band_keys,
    choose_band_layout,
    shingle_sets,
    compute_signatures,
)
from orderloom.llm.union_find import find_connected_components
from orderloom.operators.ordering import top_per_group
from orderloom.operators.skew import choose_partition_count
from orderloom.workspace import Workspace, materialize

_CHUNK_BYTES = 2**20
# A document with more shingles than this counts as multiple documents when sizing blocks.
_SHINGLES_PER_PLACE = 2048
_FIRST_BUCKETS = 3
_MATRIX_CELLS = 2**21
_SKETCH_SCHEMA = "doc_id bigint, n_shingles bigint, digest binary, bands array<bigint>"


def find_near_duplicate_groups(
    documents: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    miss_rate: float = 1e-6,
    block_documents: int = 256,
) -> DataFrame:
    """Return each document's `doc_id`, `n_shingles` and `component_id`, the smallest id in its connected component.

    Two documents share an edge if the Jaccard similarity of their `shingle_words`-word shingle sets (ASCII
    lowercased) is at least `threshold`. Every edge is verified on the full sets. A pair exactly at the
    threshold shares no band with probability `miss_rate`; more similar pairs are missed far less often.

    Buckets are split into blocks of about `block_documents`. A first pass compares each document within
    its own block in a few buckets, which connects most of each duplicate group. A second pass covers all
    buckets and blocks, but does not compare a bucket's largest component with itself again.

    Null text and text without words have no shingles and no edges. Rows with a null id are dropped, rows that
    share an id are deduplicated to the lexicographically greatest text, and other columns are ignored.
    """
    if not 0 < threshold <= 1 or shingle_words < 1:
        raise ValueError(
            "threshold must be above 0 and at most 1, and shingle_words positive"
        )
    texts = deduplicate_by_doc_id(documents)
    min_jaccard = Fraction(threshold).limit_denominator(10**6)
    sketch_fn = partial(
        _compute_sketches, shingle_words, *choose_band_layout(threshold, miss_rate)
    )
    prefer_small_arrow_batches(documents.sparkSession)
    with Workspace(documents.sparkSession) as workspace:
        store = workspace.materialize
        sketches = store(
            ensure_parallelism(texts).mapInArrow(sketch_fn, _SKETCH_SCHEMA)
        )
        # Deduplicate documents with identical shingle sets, keeping the smallest id.
        first_doc = F.min(F.struct("doc_id", "n_shingles", "bands")).alias("first")
        deduped = store(
            sketches.where("n_shingles > 0")
            .groupBy("digest")
            .agg(first_doc)
            .select("digest", "first.*")
        )

        entries = deduped.select(
            "doc_id", "n_shingles", F.explode("bands").alias("band")
        )
        shared_bands = store(
            entries.groupBy("band").count().where("count > 1").select("band")
        )
        entries = store(join_lookup(entries, shared_bands, ["band"]))
        candidates = join_lookup(
            ensure_parallelism(texts),
            store(entries.select("doc_id").distinct()),
            ["doc_id"],
        )
        shingles = store(
            candidates.mapInArrow(
                partial(_compute_shingles, shingle_words),
                "doc_id long, shingles array<long>",
            )
        )
        entries = join_lookup(
            entries, store(_prune_candidates(shingles, min_jaccard)), ["doc_id"]
        )
        members = store(_bucket_members(entries, block_documents, workspace))

        def verify_tiles(tiles: DataFrame) -> DataFrame:
            joined = (
                tiles.join(shingles, "doc_id")
                .repartition(choose_partition_count(texts), "tile")
                .sortWithinPartitions("tile")
            )
            return joined.mapInArrow(
                partial(_verify_candidate_pairs, min_jaccard),
                "doc_id bigint, root bigint",
            ).distinct()

        top_buckets = top_per_group(
            members, ["doc_id"], [F.desc("size"), "band"], _FIRST_BUCKETS
        )
        tile_key = F.xxhash64("band", _assign_block("band", F.col("blocks"))).alias(
            "tile"
        )
        components = find_connected_components(
            store(verify_tiles(top_buckets.select("doc_id", tile_key))), workspace
        )
        remaining_edges = verify_tiles(_remaining_tiles(members, components, workspace))
        components = find_connected_components(
            store(remaining_edges.unionByName(components)), workspace
        )

        representatives = join_lookup(
            deduped.select("digest", "doc_id"), components, ["doc_id"], "left"
        )
        labels = store(
            representatives.select("digest", F.coalesce("root", "doc_id").alias("root"))
        )
        labelled = join_lookup(sketches.drop("bands"), labels, ["digest"], "left")
        return materialize(
            labelled.select(
                "doc_id",
                "n_shingles",
                F.coalesce("root", "doc_id").alias("component_id"),
            )
        )


def drop_near_duplicates(documents: DataFrame, groups: DataFrame) -> DataFrame:
    """Keep the row with the smallest id, unchanged, in each group from `find_near_duplicate_groups`.

    Among rows that share an id, one with the lexicographically greatest text is kept. Rows with a null id are all kept.
    """
    id_counts = documents.groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(
        F.count("*").alias("uses")
    )
    is_duplicate = F.col("doc_id") != F.col("component_id")
    duplicates = groups.join(id_counts, "doc_id").where(
        is_duplicate | (F.col("uses") > 1)
    )
    duplicates = materialize(duplicates.select("doc_id", is_duplicate.alias("is_copy")))
    records = join_lookup(
        pack_records(documents, doc_id=F.col("doc_id").cast("long")),
        duplicates,
        ["doc_id"],
        "left",
    )
    deduped = records.where(F.col("is_copy").isNull()).select("record")
    if not duplicates.where("NOT is_copy").isEmpty():
        max_text_record = F.max_by("record", text_or_empty("record.text")).alias(
            "record"
        )
        deduped = deduped.union(
            records.where("NOT is_copy")
            .groupBy("doc_id")
            .agg(max_text_record)
            .select("record")
        )
    return unpack_records(deduped)


def _prune_candidates(shingles: DataFrame, least: Fraction) -> DataFrame:
    """Return the ids of candidates that share enough shingles with the rest to reach Jaccard similarity `least`.

    This eliminates the very large buckets of documents that share only boilerplate.
    """
    by_shingle = shingles.select(
        "doc_id", F.explode("shingles").alias("shingle")
    ).groupBy("shingle")
    unique_shingles = by_shingle.agg(
        F.count("*").alias("uses"), F.min("doc_id").alias("doc_id")
    ).where("uses = 1")
    sizes = shingles.select("doc_id", F.size("shingles").cast("long").alias("size"))
    shared_count = F.col("size") - F.coalesce("count", F.lit(0))
    shingle_counts = sizes.join(
        unique_shingles.groupBy("doc_id").count(), "doc_id", "left"
    )
    return shingle_counts.where(
        shared_count * least.denominator >= F.col("size") * least.numerator
    ).select("doc_id")


def _bucket_members(
    entries: DataFrame, block_documents: int, workspace: Workspace
) -> DataFrame:
    """Return `band`, `doc_id`, `fills` (the document's fraction of a block) and the bucket's `size` and `blocks`.

    Near-duplicates collide in many bands, so buckets with identical members are deduplicated.
    """
    block_fraction = F.ceil(F.col("n_shingles") / _SHINGLES_PER_PLACE) / block_documents
    entries = entries.select(
        "band", "doc_id", F.least(block_fraction, F.lit(1.0)).alias("fills")
    )
    buckets = entries.groupBy("band").agg(
        F.count("*").alias("size"),
        F.bit_xor(F.xxhash64("doc_id")).alias("members"),
        F.ceil(F.sum("fills")).alias("blocks"),
    )
    distinct_buckets = (
        buckets.where("size > 1")
        .groupBy("members", "size", "blocks")
        .agg(F.min("band").alias("band"))
    )
    return join_lookup(
        entries, workspace.materialize(distinct_buckets.drop("members")), ["band"]
    )


def _assign_block(key_column: str, num_blocks: Column) -> Column:
    return F.pmod(F.xxhash64(key_column, "doc_id"), num_blocks)


def _remaining_tiles(
    members: DataFrame, components: DataFrame, workspace: Workspace
) -> DataFrame:
    """Build tiles covering every pair in a bucket, except pairs already within its largest component.

    A large component dominates a bucket in every band. Those buckets are pooled so they are compared only once.
    """
    store = workspace.materialize
    members = join_lookup(members, components, ["doc_id"], "left").withColumn(
        "root", F.coalesce("root", "doc_id")
    )
    component_sizes = members.groupBy("band", "root").count()
    largest = store(
        component_sizes.groupBy("band").agg(
            F.max(F.struct("count", "root"))["root"].alias("pool")
        )
    )
    is_in_largest = (F.col("root") == F.col("pool")).alias("inside")
    pooled = store(
        join_lookup(members, largest, ["band"])
        .select("pool", "doc_id", "fills", is_in_largest)
        .distinct()
    )

    inside = F.col("inside")
    n_inner = F.col("inner")
    n_outer = F.col("outer")
    block_counts = pooled.groupBy("pool").agg(
        F.ceil(F.sum(F.when(inside, F.col("fills")))).alias("inner"),
        F.ceil(F.sum(F.when(~inside, F.col("fills")))).alias("outer"),
    )
    # Outer blocks are numbered first and pair with every block; the largest component's pair only with outer blocks.
    block_pairs = join_lookup(
        pooled, store(block_counts.dropna(subset="outer")), ["pool"]
    ).select(
        "pool",
        "doc_id",
        F.when(inside, n_outer + _assign_block("pool", n_inner))
        .otherwise(_assign_block("pool", n_outer))
        .alias("own"),
        F.explode(
            F.sequence(F.lit(0), n_outer + F.when(inside, 0).otherwise(n_inner) - 1)
        ).alias("other"),
    )
    return block_pairs.select(
        "doc_id",
        F.xxhash64("pool", F.sort_array(F.array("own", "other"))).alias("tile"),
    )


def _compute_sketches(
    words: int, bands: int, width: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for chunk in arrays.iter_chunks(batches, "text", _CHUNK_BYTES):
        shingles, offsets = shingle_sets(chunk["text"], words)
        digests = [
            hashlib.sha256(shingles[start:end]).digest()[:16]
            for start, end in pairwise(offsets.tolist())
        ]
        keys = band_keys(compute_signatures(shingles, offsets, bands * width), bands)
        band_lists = arrays.to_list_array(
            keys.ravel().view(np.int64), bands * np.arange(len(offsets))
        )
        columns = [chunk["doc_id"], np.diff(offsets), digests, band_lists]
        yield pa.record_batch(
            columns, names=["doc_id", "n_shingles", "digest", "bands"]
        )


def _compute_shingles(
    words: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for chunk in arrays.iter_chunks(batches, "text", _CHUNK_BYTES):
        shingles, offsets = shingle_sets(chunk["text"], words)
        shingle_lists = arrays.to_list_array(shingles.view(np.int64), offsets)
        yield pa.record_batch({"doc_id": chunk["doc_id"], "shingles": shingle_lists})


def _verify_candidate_pairs(
    least: Fraction, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Emit an edge from each non-root document to the smallest id in its connected component within the tile."""
    for batch in arrays.rebatch_by_key(batches, "tile"):
        ids = batch["doc_id"].to_numpy()
        shingles, offsets = arrays.flatten_lists(batch["shingles"])
        roots = ids.copy()
        for start, end in pairwise(
            arrays.run_offsets(batch["tile"].to_numpy()).tolist()
        ):
            sizes = np.diff(offsets[start : end + 1])
            intersections = _intersection_sizes(
                shingles[offsets[start] : offsets[end]], sizes
            )
            adjacency = (
                intersections * least.denominator
                >= (sizes[:, None] + sizes - intersections) * least.numerator
            )
            labels = roots[start:end]
            while (
                (min_labels := np.where(adjacency, labels, labels[:, None]).min(axis=1))
                < labels
            ).any():
                np.minimum(labels, min_labels, out=labels)
        yield pa.record_batch(
            {"doc_id": ids[roots != ids], "root": roots[roots != ids]}
        )


def _intersection_sizes(shingles: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Count the shingles shared by each pair of different sets, processing the incidence matrix in column chunks."""
    order = np.argsort(shingles)
    freq = np.diff(arrays.run_offsets(shingles[order]))
    rows = arrays.parent_indices(sizes)[order[np.repeat(freq > 1, freq)]]
    columns = arrays.parent_indices(freq[freq > 1])
    intersections = np.zeros((len(sizes), len(sizes)), np.int64)
    for start, end in pairwise(
        arrays.run_offsets(columns * len(sizes) // _MATRIX_CELLS)
    ):
        incidence = np.zeros(
            (len(sizes), columns[end - 1] - columns[start] + 1), np.float32
        )
        incidence[rows[start:end], columns[start:end] - columns[start]] = 1
        intersections += (incidence @ incidence.T).astype(np.int64)
    return intersections

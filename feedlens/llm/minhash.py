"""Near-duplicate detection with circulant MinHash (Li and Li 2022), LSH banding and exact Jaccard similarity.

1. Compute each document's band keys in a single pass. Documents with identical shingle sets are
   collapsed into one representative.
2. Pick each bucket's most central document as its pivot, and merge buckets with the same pivot into a group.
   A cluster of near duplicates therefore produces one group rather than one per band.
3. Split each group into bounded blocks and replicate the pivot to each. Compare all pairs within a block
   on their full shingle sets, and emit only a spanning forest of the similarity edges.
4. If a group has several blocks and is still disconnected, compare the documents that could still match
   against all the others, in bounded tiles.

Bucket sizes are not capped: two similar documents that share a bucket always end up in the same component.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedlens.lineage import materialize
from feedlens.llm.arrays import (
    build_list_array,
    lengths_to_offsets,
    matrix_to_list_array,
    split_batches,
    sorted_unique,
)
from feedlens.llm.components import (
    connected_components,
    local_connected_components,
    with_component,
)
from feedlens.llm.tables import (
    semi_join_ids,
    anti_join_ids,
    sanitize_text,
    assign_tiles,
    with_aggregates,
    with_lookup,
)
from feedlens.llm.words import WHITE_SPACE, Words, combine_hashes
from feedlens.operators.frames import repartition_by_keys

MAX_BATCH_BYTES = 256 * 1024
HASH_SPACE_SIZE = 1 << 20
SHINGLE_BATCH_SIZE = 2048
MEMBER_KEYS = ("group", "id")
POSTING_DTYPE = np.dtype(
    [(name, np.int64) for name in ("shingle", "component", *MEMBER_KEYS)]
    + [("settled", bool)]
)
PACKED_POSTINGS_SCHEMA = pa.schema(
    [(name, pa.int64()) for name in (*MEMBER_KEYS, "shared", "part")]
    + [("holdings", pa.binary())]
)

# Approximate number of shingles per block. Each document adds a fixed overhead of ``DOCUMENT_WEIGHT``.
BLOCK_WEIGHT = 150_000
DOCUMENT_WEIGHT = 1000
# Tiles use larger blocks because each block is replicated once for every other block.
TILE_BLOCKS = 4


@dataclass(frozen=True)
class MinHash:
    """Match documents whose sets of ``words``-word shingles have a Jaccard similarity of at least ``percent``.

    With 32 bands of 5 rows, the false negative rate for a pair at exactly 80% is three in a million.
    """

    words: int = 5
    percent: int = 80
    bands: int = 32
    rows: int = 5
    seed: int = 0
    block_weight: int = BLOCK_WEIGHT

    def __post_init__(self) -> None:
        if (
            min(self.words, self.bands, self.rows, self.block_weight) < 1
            or not 0 < self.percent <= 100
        ):
            raise ValueError(f"counts must be positive and percent at most 100: {self}")

    def shingle_sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return each text's distinct shingles as sorted 64-bit hashes. A text with too few words is one shingle."""
        words = Words(pc.ascii_lower(texts), WHITE_SPACE)
        hashes = words.hashes()
        ngram_hashes = [hashes]
        for length in range(1, self.words):
            ngram_hashes.append(combine_hashes(ngram_hashes[-1][:-1], hashes[length:]))
        shingle_sets = []
        for start, end in pairwise(lengths_to_offsets(words.counts).tolist()):
            extra_words = min(max(end - start, 1), self.words) - 1
            shingle_sets.append(
                sorted_unique(
                    ngram_hashes[extra_words][start : end - extra_words].view(np.int64)
                )
            )
        return shingle_sets

    def permutations(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the first permutation and a view of the second, where row ``i`` is its value at ``i`` per shift."""
        rng = np.random.default_rng(self.seed)
        num_shifts = self.bands * self.rows
        first_perm, second_perm = (
            rng.permutation(HASH_SPACE_SIZE).astype(np.int32) for _ in range(2)
        )
        return first_perm, sliding_window_view(
            np.concatenate([second_perm, second_perm[: num_shifts - 1]]), num_shifts
        )

    def band_keys(self, signatures: np.ndarray) -> np.ndarray:
        banded = signatures.astype(np.uint64).reshape(-1, self.bands, self.rows)
        keys = np.arange(1, self.bands + 1, dtype=np.uint64)
        for row in range(self.rows):
            keys = combine_hashes(keys, banded[:, :, row])
        return keys.view(np.int64)


def compute_signature(
    shingles: np.ndarray, first_perm: np.ndarray, shifted_perms: np.ndarray
) -> np.ndarray:
    """Return a set's minimum under the first permutation followed by each circular shift of the second."""
    positions = first_perm[shingles & (HASH_SPACE_SIZE - 1)]
    signature = np.full(shifted_perms.shape[1], HASH_SPACE_SIZE, np.int32)
    for start in range(0, len(positions), SHINGLE_BATCH_SIZE):
        np.minimum(
            signature,
            shifted_perms[positions[start : start + SHINGLE_BATCH_SIZE]].min(axis=0),
            out=signature,
        )
    return signature


def find_near_duplicates(
    documents: DataFrame, method: MinHash = MinHash()
) -> DataFrame:
    """Assign each input row to a connected component of near duplicates.

    Returns ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id in the component) and ``kept``.

    Text is split on ASCII whitespace and A-Z is lowercased. Shingles are compared by their 64-bit hashes.
    Null or blank text has no shingles and matches nothing. A row with a null id also matches nothing and is
    kept. Duplicate rows get the same result, and different texts with the same id are treated as one document
    with the union of their edges. Other columns are ignored.
    """
    texts = documents.select(F.col("doc_id").cast("long").alias("id"), sanitize_text())
    sketches = materialize(_compute_sketches(texts, method))
    by_fingerprint = sketches.filter(F.isnotnull("fingerprint")).groupBy(
        "fingerprint", "n_shingles"
    )
    representatives = materialize(
        by_fingerprint.agg(F.min("id").alias("id"), F.first("bands").alias("bands"))
    )
    members = materialize(_build_candidate_groups(representatives, method))
    # Texts are half the size of their shingle sets, so shuffle the texts and recompute the shingles.
    candidates = materialize(
        semi_join_ids(texts, members.select("id")).join(members, "id")
    )

    components = connected_components(
        _find_spanning_edges(_explode_blocks(candidates), ["group", "block"], method)
    )
    unresolved = _find_unresolved_candidates(candidates, components)
    if not unresolved.isEmpty():
        tiled = assign_tiles(
            _prune_candidates(unresolved, method),
            F.col("weight"),
            TILE_BLOCKS * method.block_weight,
        )
        extra_edges = _find_spanning_edges(
            tiled.join(unresolved.select(*MEMBER_KEYS, "text"), list(MEMBER_KEYS)),
            ["group", "low", "high"],
            method,
        )
        components = connected_components(extra_edges.union(components))

    component_lookup = with_component(
        representatives.select("fingerprint", "id"), components
    ).drop("id")
    doc_id = F.col("id")
    component = F.coalesce("component", "id")
    return with_lookup(
        sketches.drop("bands"), component_lookup, ["fingerprint"], "id"
    ).select(
        doc_id.alias("doc_id"),
        "n_shingles",
        component.alias("component_id"),
        component.eqNullSafe(doc_id).alias("kept"),
    )


def drop_near_duplicates(
    documents: DataFrame, method: MinHash = MinHash()
) -> DataFrame:
    """Keep the row with the smallest id in each group of near duplicates, preserving all columns."""
    aggregates = [F.bool_or("kept").alias("kept"), F.count("doc_id").alias("rows")]
    id_stats = (
        find_near_duplicates(documents, method)
        .groupBy(F.col("doc_id").alias("id"))
        .agg(*aggregates)
    )
    duplicates = materialize(id_stats.filter(~F.col("kept") | (F.col("rows") > 1)))
    rows = documents.select(F.col("doc_id").alias("id"), F.struct("*").alias("row"))
    deduplicated = anti_join_ids(rows, duplicates)
    repeated_ids = duplicates.filter("kept")
    if not repeated_ids.isEmpty():
        deduplicated = deduplicated.union(
            semi_join_ids(rows, repeated_ids).dropDuplicates(["id"])
        )
    return deduplicated.select("row.*")


def _compute_sketches(texts: DataFrame, method: MinHash) -> DataFrame:
    """Compute each row's shingle count, band keys and set ``fingerprint`` (null if it has no id or no shingles)."""

    def sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        permutations = method.permutations()
        for batch in split_batches(batches, "text", MAX_BATCH_BYTES):
            shingle_sets = method.shingle_sets(batch["text"])
            keys = method.band_keys(
                np.array(
                    [
                        compute_signature(shingles, *permutations)
                        for shingles in shingle_sets
                    ]
                )
            )
            yield pa.record_batch(
                {
                    "id": batch["id"],
                    "n_shingles": [len(shingles) for shingles in shingle_sets],
                    "fingerprint": [
                        xxhash.xxh3_128_digest(shingles) for shingles in shingle_sets
                    ],
                    "bands": matrix_to_list_array(keys),
                }
            )

    sketches = texts.mapInArrow(
        sketch_batches,
        "id long, n_shingles long, fingerprint binary, bands array<long>",
    )
    can_match = F.isnotnull("id") & (F.col("n_shingles") > 0)
    return sketches.withColumn("fingerprint", F.when(can_match, F.col("fingerprint")))


def _build_candidate_groups(sketches: DataFrame, method: MinHash) -> DataFrame:
    """Group documents by the pivot of each shared bucket, and compute the number of ``blocks`` per group."""
    weight = (F.col("n_shingles") + DOCUMENT_WEIGHT).alias("weight")
    bucketed = sketches.select("id", weight, F.explode("bands").alias("bucket"))
    collisions = with_aggregates(
        bucketed, ["bucket"], "id", F.count("*").alias("size"), having=F.col("size") > 1
    )
    with_centrality = materialize(
        collisions.withColumn(
            "centrality", F.sum("size").over(Window.partitionBy("id"))
        )
    )
    pivot = F.max_by("id", F.struct("centrality", "id")).alias("group")
    members = materialize(
        with_aggregates(with_centrality, ["bucket"], "id", pivot)
        .select("group", "id", "weight")
        .distinct()
    )
    return with_aggregates(
        members,
        ["group"],
        "id",
        F.ceil(F.sum("weight") / method.block_weight).alias("blocks"),
    )


def _explode_blocks(candidates: DataFrame) -> DataFrame:
    hashed_block = F.array(F.pmod(F.xxhash64("id"), "blocks"))
    blocks = F.when(
        F.col("id") == F.col("group"), F.sequence(F.lit(0), F.col("blocks") - 1)
    ).otherwise(hashed_block)
    return candidates.withColumn("block", F.explode(blocks))


def _find_unresolved_candidates(
    candidates: DataFrame, components: DataFrame
) -> DataFrame:
    """Return members of disconnected multi-block groups, flagging those in the pivot's component as ``settled``."""
    multi_block = candidates.filter(F.col("blocks") > 1).drop("blocks")
    labelled = materialize(
        with_component(multi_block.select(*MEMBER_KEYS).distinct(), components)
    )
    pivot_component = F.max(
        F.when(F.col("id") == F.col("group"), F.col("component"))
    ).alias("main")
    is_disconnected = (F.min("component") < F.max("component")).alias("mixed")
    disconnected = with_aggregates(
        labelled,
        ["group"],
        "id",
        pivot_component,
        is_disconnected,
        having=F.col("mixed"),
    )
    in_pivot_component = (F.col("component") == F.col("main")).alias("settled")
    return materialize(
        multi_block.join(
            disconnected.select(*MEMBER_KEYS, "component", in_pivot_component),
            list(MEMBER_KEYS),
        )
    )


def _prune_candidates(candidates: DataFrame, method: MinHash) -> DataFrame:
    """Drop documents that are not ``settled`` and share too few shingles with other components to gain an edge.

    The filter is exact and runs in linear time. It prunes buckets where unrelated documents collide because
    they share a passage. Each task pre-aggregates the common shingles; the rest are shuffled as packed arrays
    to partitions of bounded size. The result has no ``text`` column.
    """
    members = candidates.drop("text")
    num_partitions = (
        members.agg(F.sum("weight")).first()[0] // (TILE_BLOCKS * method.block_weight)
        + 1
    )
    counts_schema = "group long, id long, shared long"

    def preaggregate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, "text", MAX_BATCH_BYTES):
            shingle_sets = method.shingle_sets(batch["text"])
            sizes = [len(shingles) for shingles in shingle_sets]
            member_cols = [
                np.repeat(batch[name].to_numpy(zero_copy_only=False), sizes)
                for name in POSTING_DTYPE.names[1:]
            ]
            counts, remaining = _count_shared_shingles(
                np.rec.fromarrays(
                    [np.concatenate(shingle_sets), *member_cols], dtype=POSTING_DTYPE
                )
            )
            remaining = remaining[
                np.argsort(remaining["shingle"] % num_partitions, kind="stable")
            ]
            partition_ids, starts = np.unique(
                remaining["shingle"] % num_partitions, return_index=True
            )
            packed_rows = [
                {"part": partition_id, "holdings": postings.tobytes()}
                for partition_id, postings in zip(
                    partition_ids, np.split(remaining, starts[1:])
                )
            ]
            yield pa.RecordBatch.from_pylist(
                counts.to_pylist() + packed_rows, PACKED_POSTINGS_SCHEMA
            )

    def aggregate_partition(packed_rows: pa.Table) -> pa.Table:
        return _count_shared_shingles(
            np.frombuffer(b"".join(packed_rows["holdings"].to_pylist()), POSTING_DTYPE)
        )[0]

    map_output = materialize(
        candidates.mapInArrow(
            preaggregate, f"{counts_schema}, part long, holdings binary"
        )
    )
    shuffled_counts = (
        repartition_by_keys(map_output.filter(F.isnotnull("part")), "part")
        .groupBy("part")
        .applyInArrow(aggregate_partition, counts_schema)
    )
    all_counts = shuffled_counts.union(
        map_output.filter(F.isnull("part")).select(*shuffled_counts.columns)
    )
    with_counts = members.join(
        all_counts.groupBy(*MEMBER_KEYS).agg(F.sum("shared").alias("shared")),
        list(MEMBER_KEYS),
        "left",
    )
    can_match = 100 * F.col("shared") >= method.percent * (
        F.col("weight") - DOCUMENT_WEIGHT
    )
    return materialize(with_counts.filter(F.col("settled") | can_match).drop("shared"))


def _count_shared_shingles(postings: np.ndarray) -> tuple[pa.Table, np.ndarray]:
    """For each member not yet ``settled``, count its shingles that occur in multiple components of ``postings``.

    Also returns the postings needed downstream: those still unresolved, plus at most two representatives of
    every other shingle, regardless of its frequency.
    """
    postings = postings[np.lexsort((postings["component"], postings["shingle"]))]
    _, first_indices, lengths = np.unique(
        postings["shingle"], return_index=True, return_counts=True
    )
    last_indices = first_indices + lengths - 1
    spans_components = np.repeat(
        postings["component"][first_indices] < postings["component"][last_indices],
        lengths,
    )
    shared = postings[spans_components & ~postings["settled"]]
    by_member = pa.table({name: shared[name] for name in MEMBER_KEYS}).group_by(
        MEMBER_KEYS, use_threads=False
    )
    postings["settled"] |= spans_components
    keep_mask = ~postings["settled"]
    keep_mask[first_indices] = keep_mask[last_indices] = True
    return (
        by_member.aggregate([([], "count_all")]).rename_columns(
            {"count_all": "shared"}
        ),
        postings[keep_mask],
    )


def _find_spanning_edges(
    candidates: DataFrame, group_keys: list[str], method: MinHash
) -> DataFrame:
    """Return a spanning forest of the similarity edges among texts with the same ``group_keys`` values."""

    def verify_block(block: pa.Table) -> pa.Table:
        shingle_sets = method.shingle_sets(block["text"].combine_chunks())
        ids = block["id"].to_numpy()
        sizes = np.array([len(shingles) for shingles in shingle_sets])
        intersections = _count_intersections(np.concatenate(shingle_sets), sizes)
        is_match = 100 * intersections >= method.percent * (
            sizes[:, None] + sizes - intersections
        )
        return pa.table(
            {"id": ids, "other": local_connected_components(ids, *np.nonzero(is_match))}
        )

    return (
        repartition_by_keys(candidates.select(*group_keys, "id", "text"), *group_keys)
        .groupBy(*group_keys)
        .applyInArrow(verify_block, "id long, other long")
    )


def _count_intersections(shingles: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Compute the intersection size of each pair of different sets, using matrix products over shared shingles."""
    order = np.argsort(shingles)
    set_ids = np.repeat(np.arange(len(sizes)), sizes)[order]
    sorted_shingles = shingles[order]
    is_repeat = np.concatenate(
        [[False], sorted_shingles[1:] == sorted_shingles[:-1], [False]]
    )
    shared_indices = np.flatnonzero(is_repeat[:-1] | is_repeat[1:])
    set_ids = set_ids[shared_indices]
    columns = np.cumsum(~is_repeat[shared_indices]) - 1
    intersections = np.zeros((len(sizes), len(sizes)), np.int64)
    starts = np.flatnonzero(np.diff(columns // SHINGLE_BATCH_SIZE, prepend=-1))
    for start, end in pairwise([*starts, len(columns)]):
        incidence = np.zeros(
            (len(sizes), columns[end - 1] - columns[start] + 1), np.float32
        )
        incidence[set_ids[start:end], columns[start:end] - columns[start]] = 1
        intersections += (incidence @ incidence.T).astype(np.int64)
    return intersections

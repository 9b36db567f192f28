"""Near-duplicate detection for embeddings using sorted random projections (after Charikar 2002).

1. Collapse identical vectors into one representative.
2. In each pass, sort all vectors by a key of random hyperplane signs so that similar vectors tend to be
   neighbours, and compare each with the next ``window`` vectors. The passes shuffle one byte per dimension.
3. Merge the candidate pairs from all passes into groups. If more than ``window`` vectors share a long prefix,
   the window cannot cover them all, so this dense bucket joins one group regardless of distance.
4. Count the similarity edges within each group exactly, in double precision. Vectors within half the threshold
   angle of the group's centroid all match each other and need no comparison. Only the remaining pairs are
   compared, in bounded tiles that return counts and a spanning forest instead of pairs.

A tight cluster of any size therefore takes linear work. A diffuse one takes quadratic work, spread over many tasks.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlens.lineage import materialize
from feedlens.llm.arrays import list_array_to_matrix, matrix_to_list_array
from feedlens.llm.components import (
    connected_components,
    local_connected_components,
    with_component,
)
from feedlens.llm.tables import (
    with_global_rank,
    integer_divide,
    assign_tiles,
    with_aggregates,
    with_lookup,
)
from feedlens.llm.vectors import all_finite, dot
from feedlens.operators.frames import repartition_by_keys

KEY_BITS = 63
# Prefix bits added to ``window_bits``. Only a dense cluster can fill a window with a prefix this much longer.
DENSE_BUCKET_BITS = 10
WINDOWS_PER_TASK = 32
# Candidate passes widen the threshold angle by this factor so that vectors on a cluster's boundary join its group.
REACH = 1.2
EDGE_SCHEMA = "id long, other long"


@dataclass(frozen=True)
class RandomProjections:
    """Match vectors whose cosine similarity is at least ``cosine``.

    The number of passes is derived from the table size so that, for uniformly distributed vectors, an isolated pair
    exactly at the threshold is missed with probability about ``miss_rate``. Closer pairs are missed far less often.
    """

    cosine: float = 0.95
    window: int = 256
    miss_rate: float = 1e-5
    seed: int = 0
    block_rows: int = 1024

    def __post_init__(self) -> None:
        if not (
            0 < self.cosine < 1
            and 0 < self.miss_rate < 1
            and min(self.window, self.block_rows) > 0
        ):
            raise ValueError(
                f"cosine and miss_rate must lie between 0 and 1, and sizes be positive: {self}"
            )

    @property
    def angle(self) -> float:
        return math.acos(self.cosine)

    def window_bits(self, num_vectors: int) -> int:
        """Return the prefix length at which at most ``window`` uniformly distributed vectors share a prefix."""
        return (num_vectors // self.window).bit_length()

    def passes(self, num_vectors: int) -> int:
        pass_miss_rate = 1 - (1 - self.angle / math.pi) ** self.window_bits(num_vectors)
        return (
            math.ceil(math.log(self.miss_rate) / math.log(pass_miss_rate))
            if pass_miss_rate
            else 1
        )


def near_duplicates(
    embeddings: DataFrame, method: RandomProjections = RandomProjections()
) -> DataFrame:
    """Assign each vector to a connected component of near duplicates.

    Returns ``vec_id``, ``n_links`` (edges to other ids), ``component_id`` (the component's smallest id) and ``kept``.

    An ``embedding`` that is null, empty or all zeros, or contains a null or non-finite value, matches nothing.
    The same applies to a null id. Shorter vectors are zero-padded. Duplicate ids produce one row, based on the
    smallest of their valid vectors. Other columns are ignored.
    """
    is_valid = (
        F.isnotnull("vec_id")
        & all_finite("embedding")
        & F.exists("embedding", lambda x: x != 0)
    )
    by_id = embeddings.groupBy(F.col("vec_id").cast("long").alias("id"))
    fingerprint = F.struct(*[F.xxhash64(F.lit(salt), "vector") for salt in range(2)])
    vectors = by_id.agg(F.min(F.when(is_valid, F.col("embedding"))).alias("vector"))
    vectors = materialize(
        vectors.withColumn("fingerprint", F.when(F.isnotnull("vector"), fingerprint))
    )
    representatives = materialize(
        vectors.filter(F.isnotnull("vector"))
        .groupBy("fingerprint")
        .agg(
            F.min("id").alias("id"),
            F.count("*").alias("copies"),
            F.first("vector").alias("vector"),
        )
    )
    num_vectors, dim = representatives.agg(
        F.count("*"), F.coalesce(F.max(F.size("vector")), F.lit(1))
    ).first()

    candidate_groups = connected_components(
        _find_candidate_edges(representatives, num_vectors, dim, method)
    )
    membership = candidate_groups.union(
        candidate_groups.select("component", "component").distinct()
    ).toDF("id", "group")
    edges = materialize(
        _find_exact_edges(
            representatives.drop("fingerprint").join(membership, "id"), dim, method
        )
    )
    with_counts = representatives.join(
        edges.groupBy("id").agg(F.sum("links").alias("links")), "id", "left"
    )
    component_lookup = with_component(with_counts, connected_components(edges)).select(
        "fingerprint",
        "component",
        (F.zeroifnull("links") + F.col("copies") - 1).alias("n_links"),
    )
    vec_id = F.col("id")
    component = F.coalesce("component", "id")
    return with_lookup(
        vectors.drop("vector"), component_lookup, ["fingerprint"], "id"
    ).select(
        vec_id.alias("vec_id"),
        F.zeroifnull("n_links").alias("n_links"),
        component.alias("component_id"),
        component.eqNullSafe(vec_id).alias("kept"),
    )


def _l2_normalize(matrix: np.ndarray) -> np.ndarray:
    scaled = matrix / np.abs(matrix).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def _find_candidate_edges(
    vectors: DataFrame, num_vectors: int, dim: int, method: RandomProjections
) -> DataFrame:
    """Return a spanning forest of the pairs that any pass finds to be close or in the same dense bucket."""
    num_passes = method.passes(num_vectors)
    window = method.window
    min_cosine = math.cos(REACH * method.angle)
    prefix_shift = max(
        KEY_BITS - method.window_bits(num_vectors) - DENSE_BUCKET_BITS, 0
    )

    def sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hyperplanes = np.random.default_rng(method.seed).standard_normal(
            (num_passes, dim, KEY_BITS)
        )
        for batch in batches:
            unit_vectors = _l2_normalize(
                list_array_to_matrix(batch["vector"], dim).astype(float)
            )
            keys = np.stack(
                [
                    (unit_vectors @ normals > 0) @ (1 << np.arange(KEY_BITS))
                    for normals in hyperplanes
                ],
                axis=1,
            )
            quantized = np.rint(
                127 * unit_vectors / np.abs(unit_vectors).max(axis=1, keepdims=True)
            ).astype(np.int8)
            yield pa.record_batch(
                {
                    "id": batch["id"],
                    "keys": matrix_to_list_array(keys),
                    "code": [*map(bytes, quantized)],
                }
            )

    def compare_neighbours(segment: pa.Table) -> pa.Table:
        segment = segment.sort_by("rank")
        ids = segment["id"].to_numpy()
        prefixes = segment["key"].to_numpy() >> prefix_shift
        quantized = np.frombuffer(
            b"".join(segment["code"].to_numpy()), np.int8
        ).reshape(-1, dim)
        unit_vectors = _l2_normalize(quantized.astype(float))
        pairs = []
        for start in range(0, len(ids), window):
            is_close = (
                unit_vectors[start : start + window]
                @ unit_vectors[start : start + 2 * window].T
                >= min_cosine
            )
            pairs.append(np.argwhere(np.tril(np.triu(is_close, 1), window)) + start)
        in_dense_bucket = np.isin(
            prefixes, prefixes[window:][prefixes[window:] == prefixes[:-window]]
        )
        pairs.append(
            np.argwhere(in_dense_bucket[1:] & (prefixes[1:] == prefixes[:-1])) + [0, 1]
        )
        component_ids = local_connected_components(ids, *np.concatenate(pairs).T)
        return pa.table({"id": ids, "other": component_ids}).filter(
            ids != component_ids
        )

    sketches = materialize(
        vectors.select("id", "vector").mapInArrow(
            sketch_batches, "id long, keys array<long>, code binary"
        )
    )
    keyed = sketches.select("id", F.posexplode("keys").alias("pass", "key"))
    ranked = with_global_rank(keyed, "pass", "key", "id").join(
        sketches.select("id", "code"), "id"
    )
    # Split the concatenated sorted passes into segments that overlap by one window.
    segment_bounds = [
        integer_divide(F.col("rank") - offset, window * WINDOWS_PER_TASK)
        for offset in (window, 0)
    ]
    segmented = ranked.select(
        "id",
        "key",
        "rank",
        "code",
        F.explode(F.sequence(*segment_bounds)).alias("stretch"),
    )
    return (
        repartition_by_keys(segmented, "stretch")
        .groupBy("stretch")
        .applyInArrow(compare_neighbours, EDGE_SCHEMA)
    )


def _find_exact_edges(
    members: DataFrame, dim: int, method: RandomProjections
) -> DataFrame:
    """Return connected ``id`` and ``other`` pairs, with partial ``links`` counts that sum to each id's group degree."""
    max_abs = F.greatest(F.array_max("vector"), -F.array_min("vector")).cast("double")
    scaled = members.withColumn("largest", max_abs).withColumn(
        "scaled", F.expr("transform(vector, x -> x / largest)")
    )
    sum_exprs = ", ".join(f"sum(get(scaled, {index}))" for index in range(dim))
    with_centroid = with_aggregates(
        materialize(scaled),
        ["group"],
        "id",
        F.expr(f"array({sum_exprs})").alias("centre"),
    )
    norm_product = F.sqrt(dot("scaled", "scaled") * dot("centre", "centre"))
    is_near_centroid = (norm_product > 0) & (
        dot("scaled", "centre") > (math.cos(method.angle / 2) + 1e-9) * norm_product
    )
    members = materialize(
        with_centroid.select(*members.columns, is_near_centroid.alias("settled"))
    )

    core_aggregates = [F.min("id").alias("other"), F.sum("copies").alias("core")]
    core_members = with_aggregates(
        members.filter("settled").drop("vector"), ["group"], "id", *core_aggregates
    )

    def compare_tile(tile: pa.Table) -> pa.Table:
        ids, copies, block, low, high = (
            tile[name].to_numpy() for name in ("id", "copies", "block", "low", "high")
        )
        unit_vectors = _l2_normalize(
            list_array_to_matrix(tile["vector"], dim).astype(float)
        )
        low_indices = np.flatnonzero(block == low)
        high_indices = np.flatnonzero(block == high)
        is_match = (
            unit_vectors[low_indices] @ unit_vectors[high_indices].T >= method.cosine
        )
        left, right = np.nonzero(
            np.triu(is_match, 1) if low[0] == high[0] else is_match
        )
        left = low_indices[left]
        right = high_indices[right]
        degrees = np.bincount(left, copies[right], len(ids)) + np.bincount(
            right, copies[left], len(ids)
        )
        table = pa.table(
            {
                "id": ids,
                "other": local_connected_components(ids, left, right),
                "links": degrees.astype(np.int64),
            }
        )
        return table.filter(degrees > 0)

    tile_keys = ["group", "low", "high"]
    by_tile = repartition_by_keys(
        assign_tiles(members, F.lit(1), method.block_rows), *tile_keys
    ).groupBy(*tile_keys)
    core_edges = core_members.select("id", "other", F.col("core") - F.col("copies"))
    return by_tile.applyInArrow(compare_tile, f"{EDGE_SCHEMA}, links long").union(
        core_edges
    )

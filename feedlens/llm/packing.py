"""Pack tokenized documents into training sequences by solving a cutting-stock problem.

A document is split only if it exceeds the sequence length. Spark aggregates the chunks into a length
histogram, ``cutting_stock`` turns that into packing patterns, and each chunk is assigned to a sequence
by its rank among chunks of the same length. Only the histogram and the patterns are held on the driver,
and both are bounded by the sequence length.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import accumulate

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedlens.llm.cutting_stock import Pattern, solve_cutting_stock
from feedlens.llm.tables import with_global_rank, integer_divide, materialize_table
from feedlens.operators.frames import create_local_df

PLACEMENT_SCHEMA = (
    "size long, first_rank long, last_rank long, first_sequence long, sequences long"
)


def chunk_tokens(
    tokens: DataFrame, capacity: int = 4096, id_bytes: int = 4
) -> DataFrame:
    """Split each row from ``tokens.tokenize`` into chunks of ``capacity`` tokens. The last chunk may be shorter.

    Returns ``doc_id``, ``start`` (the chunk's token offset in the document), ``length``, ``ids`` and ``doc_tokens``.
    """
    start = F.col("start")
    doc_tokens = F.col("doc_tokens")
    return tokens.withColumn(
        "start", F.explode(F.sequence(F.lit(0), doc_tokens - 1, F.lit(capacity)))
    ).select(
        "doc_id",
        "start",
        F.least(doc_tokens - start, F.lit(capacity)).alias("length"),
        F.substring(
            "ids", (start * id_bytes + 1).cast("int"), capacity * id_bytes
        ).alias("ids"),
        "doc_tokens",
    )


def pack(chunks: DataFrame, capacity: int = 4096, grain: int = 8) -> DataFrame:
    """Assign each chunk a ``sequence_id`` (contiguous, starting at 0) and an ``offset`` within that sequence.

    ``chunks`` requires ``doc_id``, ``start`` and a ``length`` from 1 to ``capacity``. Other columns are passed
    through and shuffled once; existing ``sequence_id`` and ``offset`` columns are replaced. Lengths are rounded up
    to multiples of ``grain`` for planning, which adds ``(grain - 1) / 2`` padding tokens per chunk on average.

    Duplicate rows are all packed, in different sequences where the plan allows. A null ``doc_id`` is treated as a
    regular id. Empty input gives empty output. The result does not depend on partitioning.
    """
    if grain < 1 or capacity % grain:
        raise ValueError(
            f"grain must divide the capacity of {capacity}, not be {grain}"
        )
    chunks = chunks.drop("sequence_id", "offset", "_piece")
    indexed_chunks = materialize_table(
        chunks.withColumn("_piece", F.monotonically_increasing_id()), "pieces"
    )
    chunk_sizes = indexed_chunks.select(
        "_piece",
        "length",
        integer_divide(F.col("length") + grain - 1, grain).alias("size"),
        F.xxhash64("doc_id", "start", "length").alias("draw"),
    )
    plan = solve_cutting_stock(
        dict(chunk_sizes.groupBy("size").count().collect()), capacity // grain
    )
    placements = create_local_df(
        chunks.sparkSession, _iter_placements(plan), PLACEMENT_SCHEMA
    )

    rank = F.col("rank")
    cumulative_length = F.sum("length").over(
        Window.partitionBy("sequence_id").orderBy(rank.desc())
    )
    assignments = (
        with_global_rank(chunk_sizes, "size", "draw", "_piece")
        .join(F.broadcast(placements), "size")
        .filter(rank.between(F.col("first_rank"), F.col("last_rank")))
        .withColumn(
            "sequence_id",
            F.col("first_sequence") + (rank - F.col("first_rank")) % F.col("sequences"),
        )
        .select(
            "_piece",
            "sequence_id",
            (cumulative_length - F.col("length")).alias("offset"),
        )
    )
    return indexed_chunks.join(assignments.hint("shuffle_hash"), "_piece").drop(
        "_piece"
    )


def _iter_placements(
    plan: Sequence[Pattern],
) -> Iterator[tuple[int, int, int, int, int]]:
    """Yield rows that map rank ranges of the size-sorted chunks to each pattern's sequences."""
    first_sequences = accumulate((pattern.bins for pattern in plan), initial=0)
    demands = [
        (size, first_sequence, pattern.bins, count)
        for pattern, first_sequence in zip(plan, first_sequences)
        for size, count in pattern.items.items()
    ]
    rank = 0
    for size, first_sequence, num_sequences, count in sorted(demands):
        yield size, rank, rank + num_sequences * count - 1, first_sequence, num_sequences
        rank += num_sequences * count


def assemble_sequences(
    packed: DataFrame,
    capacity: int = 4096,
    pad_id: int = 0,
    id_bytes: int = 4,
    by: Sequence[str] = ("sequence_id",),
) -> DataFrame:
    """Concatenate each sequence's chunks into ``ids``, padded to ``capacity``, and count ``n_tokens``."""
    ordered_ids = F.sort_array(F.collect_list(F.struct("offset", "ids")))["ids"]
    # array_join only supports string arrays; the casts preserve the underlying bytes.
    concatenated_ids = F.array_join(ordered_ids.cast("array<string>"), "").cast(
        "binary"
    )
    padding = F.lit(bytearray(pad_id.to_bytes(id_bytes, "little")))
    return packed.groupBy(*by).agg(
        F.sum("length").alias("n_tokens"),
        F.rpad(concatenated_ids, capacity * id_bytes, padding).alias("ids"),
    )

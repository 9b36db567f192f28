"""Write token sequences to binary shards in the order a training run will read them.

A keyed Feistel permutation assigns each sequence a slot without sorting by random keys. Slot ``s`` is record
``s % per_shard`` of the single file in ``records/shard=<s // per_shard>``, so a reader scans the files
sequentially and can resume with one seek. Each record holds the token ids (little-endian, unsigned, padded)
followed by a 48-byte text trailer with the slot, the ``sequence_id`` and the number of non-padding tokens.

Shards are written through Spark's file committer, so task retries leave no partial output and any file system
is supported. The ``manifest`` is written last and marks the output directory as complete.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import astuple, dataclass, fields

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlens.lineage import materialize
from feedlens.llm.packing import assemble_sequences
from feedlens.llm.tables import integer_divide, short_lived_shuffles, materialize_table
from feedlens.llm.tokens import TOKENS_SCHEMA, make_batch_encoder, select_id_and_text
from feedlens.llm.words import mix64
from feedlens.operators.frames import create_local_df
from feedlens.operators.joins import broadcast_if_small
from feedlens.operators.ranking import running_total
from feedlens.sources import files

FEISTEL_ROUNDS = 8
TRAILER_FORMAT = "%018d %018d %09d"
TRAILER_BYTES = 48
SEQUENCE_SCHEMA = "slot long, shard long, byte_offset long, sequence_id long, n_tokens long, ids binary"


@dataclass(frozen=True)
class ShardLayout:
    """The layout of sequences in shards, and the permutation ``key`` that determines their order."""

    length: int = 4096
    id_bytes: int = 2
    per_shard: int = 4096
    pad_id: int = 0
    key: int = 0

    @property
    def stride(self) -> int:
        return self.length * self.id_bytes + TRAILER_BYTES

    def locate(self, slot: int) -> tuple[int, int]:
        """Return the shard index and byte offset of a slot's record."""
        return slot // self.per_shard, slot % self.per_shard * self.stride


MANIFEST_SCHEMA = ", ".join(
    f"{name} long"
    for name in [*(field.name for field in fields(ShardLayout)), "stride", "sequences"]
)


def permute(indices: np.ndarray, count: int, key: int) -> np.ndarray:
    """Map ``indices`` through a keyed permutation of ``range(count)``.

    A Feistel network permutes the range up to the next power of four. Out-of-range results are permuted again
    until they are in range (cycle-walking; Black and Rogaway 2002), which takes under four iterations on average.
    """
    if len(indices) and not 0 <= indices.min() <= indices.max() < count:
        raise ValueError(f"only numbers from 0 to {count - 1} can be permuted")
    half_bits = np.uint64(max(1, ((count - 1).bit_length() + 1) // 2))
    mask = (np.uint64(1) << half_bits) - np.uint64(1)
    round_keys = np.frombuffer(
        hashlib.shake_128(str(key).encode()).digest(8 * FEISTEL_ROUNDS), "<u8"
    )
    values = indices.astype(np.uint64)
    pending = np.arange(len(indices))
    while len(pending):
        left = values[pending] >> half_bits
        right = values[pending] & mask
        for round_key in round_keys:
            left, right = right, left ^ (mix64(right ^ round_key) & mask)
        values[pending] = (left << half_bits) | right
        pending = pending[values[pending] >= count]
    return values.astype(np.int64)


def concatenate_and_chunk(
    documents: DataFrame,
    tokenizer_path: str,
    eos_id: int,
    layout: ShardLayout = ShardLayout(),
) -> DataFrame:
    """Tokenize documents, concatenate them in ``doc_id`` order, and split into sequences of ``layout.length``.

    Returns segments with ``doc_id``, ``sequence_id``, ``offset``, ``length`` and ``ids``. Only the last sequence
    can be shorter. Null text encodes to just ``eos_id``. Rows with a null id come first and duplicate rows are
    kept; in both cases their order follows the input. Other columns are ignored.

    Token offsets are accumulated per run of consecutive ids. A table stored in id order has few runs, so the
    offsets can be broadcast, which avoids shuffling the tokens in this step.
    """
    seq_len, id_bytes = layout.length, layout.id_bytes
    encode = make_batch_encoder(
        documents.sparkSession, tokenizer_path, eos_id, id_bytes
    )
    # Run both steps in one mapInArrow call; otherwise each task would hold two Python workers.
    tokenized = select_id_and_text(documents).mapInArrow(
        lambda batches: _add_run_offsets(encode(batches)),
        f"{TOKENS_SCHEMA}, rows_before long, tokens_before long",
    )
    tokens_df = materialize_table(
        tokenized.withColumn(
            "run", F.monotonically_increasing_id() - F.col("rows_before")
        ),
        "tokens",
    )
    runs = tokens_df.groupBy("run").agg(
        F.min("doc_id").alias("first_id"), F.sum("doc_tokens").alias("tokens")
    )
    partitioned_runs = materialize(
        runs.repartitionByRange("first_id", "run").withColumn(
            "range", F.spark_partition_id()
        )
    )
    run_offsets = running_total(
        partitioned_runs, "tokens", [], F.col("range"), "first_id", "run"
    ).select("run", "before")

    doc_start = F.col("before") + F.col("tokens_before")
    doc_end = doc_start + F.col("doc_tokens")
    seq_start = F.col("sequence_id") * seq_len
    segment_start = F.greatest(doc_start, seq_start)
    segment_len = F.least(doc_end, seq_start + seq_len) - segment_start
    ids = F.substring(
        "ids",
        ((segment_start - doc_start) * id_bytes + 1).cast("int"),
        (segment_len * id_bytes).cast("int"),
    )
    return (
        tokens_df.join(broadcast_if_small(run_offsets), "run")
        .withColumn(
            "sequence_id",
            F.explode(
                F.sequence(
                    integer_divide(doc_start, seq_len),
                    integer_divide(doc_end - 1, seq_len),
                )
            ),
        )
        .select(
            "doc_id",
            "sequence_id",
            (segment_start - seq_start).alias("offset"),
            segment_len.alias("length"),
            ids.alias("ids"),
        )
    )


def _add_run_offsets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add how many rows and tokens precede each row in its run of consecutive ids."""
    expected_id, row_offset, token_offset = None, 0, 0
    for batch in batches:
        offsets = []
        for doc_id, token_count in zip(
            batch["doc_id"].tolist(), batch["doc_tokens"].tolist()
        ):
            if doc_id != expected_id:
                row_offset = token_offset = 0
            offsets.append((row_offset, token_offset))
            expected_id = None if doc_id is None else doc_id + 1
            row_offset = row_offset + 1
            token_offset = token_offset + token_count
        names = [*batch.schema.names, "rows_before", "tokens_before"]
        yield pa.record_batch([*batch.columns, *map(pa.array, zip(*offsets))], names)


def write_shards(
    segments: DataFrame,
    output_dir: str,
    layout: ShardLayout = ShardLayout(),
    waves: int = 3,
) -> int:
    """Write segments from ``concatenate_and_chunk`` or ``packing.pack`` as shuffled shards.

    A single shuffle both co-locates each sequence's segments and sends each slot range to its writer task.
    Shards are written in up to ``waves`` passes, each of which rereads ``segments``, so executor disks hold only
    one wave's tokens at a time. The output does not depend on the number of waves.

    Returns the number of sequences. Empty input produces a manifest and no shards. Raises an error rather than
    overwriting existing shards in ``output_dir``.
    """
    if waves < 1:
        raise ValueError(f"waves must be positive, not {waves}")
    spark, key = segments.sparkSession, layout.key
    num_sequences = segments.agg(F.zeroifnull(F.max("sequence_id") + 1)).first()[0]
    num_shards = max(1, -(-num_sequences // layout.per_shard))
    shards_per_wave = -(-num_shards // waves)

    @F.arrow_udf("long")
    def assign_slots(sequence_ids: pa.Array) -> pa.Array:
        return pa.array(permute(sequence_ids.to_numpy(), num_sequences, key))

    # Mark the UDF as nondeterministic so that Spark does not evaluate it a second time for each wave's filter.
    slot = assign_slots.asNondeterministic()("sequence_id").alias("slot")
    slotted_df = segments.select("sequence_id", "offset", "length", "ids", slot)
    slotted_df = slotted_df.withColumn(
        "shard", integer_divide(F.col("slot"), layout.per_shard).cast("int")
    )
    with short_lived_shuffles(spark):
        for first_shard in range(0, num_shards, shards_per_wave):
            wave_df = slotted_df.filter(
                F.col("shard").between(first_shard, first_shard + shards_per_wave - 1)
            )
            writer = _build_shard_records(
                wave_df.repartitionById(shards_per_wave, "shard"), layout
            ).write.partitionBy("shard")
            writer = writer.mode("append" if first_shard else "error").options(
                maxRecordsPerFile=0
            )
            writer.text(f"{output_dir}/records", "none", "\n")
    create_local_df(
        spark, [(*astuple(layout), layout.stride, num_sequences)], MANIFEST_SCHEMA
    ).write.json(f"{output_dir}/manifest")
    return num_sequences


def _build_shard_records(segments: DataFrame, layout: ShardLayout) -> DataFrame:
    """Build (``shard``, ``record``) rows in slot order. ``segments`` must already be partitioned by shard."""
    sequences = assemble_sequences(
        segments,
        layout.length,
        layout.pad_id,
        layout.id_bytes,
        by=["shard", "slot", "sequence_id"],
    )
    record = F.concat(
        F.col("ids").cast("string"),
        F.format_string(TRAILER_FORMAT, "slot", "sequence_id", "n_tokens"),
    )
    return sequences.sortWithinPartitions("shard", "slot").select(
        "shard", record.alias("record")
    )


def read_layout(spark: SparkSession, input_dir: str) -> ShardLayout:
    manifest = spark.read.schema(MANIFEST_SCHEMA).json(f"{input_dir}/manifest").first()
    return ShardLayout(*[manifest[field.name] for field in fields(ShardLayout)])


def read_shards(spark: SparkSession, input_dir: str, first_slot: int = 0) -> DataFrame:
    """Read sequences starting at ``first_slot``, without opening earlier shards.

    Returns ``slot``, ``shard``, ``byte_offset``, ``sequence_id``, ``n_tokens`` and the unpadded ``ids``.
    """
    layout = read_layout(spark, input_dir)
    first_shard, _ = layout.locate(first_slot)
    shard_dirs = files.glob_paths(spark, f"{input_dir}/records", "shard=*")
    selected_paths = [
        files.escape_glob(path)
        for path in shard_dirs
        if int(path.rpartition("=")[2]) >= first_shard
    ]
    if not selected_paths:
        return create_local_df(spark, [], SEQUENCE_SCHEMA)

    def parse_record(record: bytes) -> tuple:
        slot, sequence_id, token_count = map(int, record[-TRAILER_BYTES:].split())
        return (
            slot,
            *layout.locate(slot),
            sequence_id,
            token_count,
            record[: token_count * layout.id_bytes],
        )

    # binaryRecords streams records, whereas the binaryFile data source would load a whole shard as one value.
    records = spark.sparkContext.binaryRecords(",".join(selected_paths), layout.stride)
    return spark.createDataFrame(
        records.map(parse_record), SEQUENCE_SCHEMA, verifySchema=False
    ).filter(F.col("slot") >= first_slot)

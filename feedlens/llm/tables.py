"""DataFrame helpers shared by the corpus operators. All avoid processing a large group in a single task."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlens.functions.columns import ColumnOrName
from feedlens.lineage import materialize, new_scratch_dir
from feedlens.operators.frames import create_local_df

# ``monotonically_increasing_id`` stores the row index within a partition in this many low bits.
ROW_BITS = 33

# The id Bloom filter has at most 2^20 64-bit words.
FILTER_WORD_BITS = 20

SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def sanitize_text(col_name: str = "text") -> Column:
    """Replace nulls in a text column with the empty string, and invalid UTF-8 with U+FFFD."""
    return F.coalesce(
        F.make_valid_utf8(F.col(col_name).cast("string")), F.lit("")
    ).alias(col_name)


def computed(
    func: Callable[[Iterator[pa.Array]], Iterator[pa.Array]],
    return_type: str,
    text_col: str = "text",
) -> Column:
    """Apply an iterator Arrow UDF to sanitized text, evaluating it only once even if the result is filtered on."""
    return F.arrow_udf(func, return_type).asNondeterministic()(sanitize_text(text_col))


def integer_divide(dividend: Column, divisor: Column | int) -> Column:
    """Return the integer quotient, which stays exact for values beyond double precision."""
    return F.call_function("div", dividend, F.lit(divisor))


def materialize_table(df: DataFrame, purpose: str) -> DataFrame:
    """Materialize ``df`` as Parquet in the shared scratch directory. Unlike a checkpoint, it allows column pruning."""
    path = new_scratch_dir(df.sparkSession, purpose)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def short_lived_shuffles(spark: SparkSession) -> Iterator[None]:
    """Make Spark delete shuffle files as soon as each query ends instead of waiting for garbage collection."""
    previous_value = spark.conf.get(SHUFFLE_CLEANUP_CONF)
    spark.conf.set(SHUFFLE_CLEANUP_CONF, True)
    try:
        yield
    finally:
        spark.conf.set(SHUFFLE_CLEANUP_CONF, previous_value)


def with_global_rank(df: DataFrame, *order_by: ColumnOrName) -> DataFrame:
    """Add ``rank``, a 0-based global row number in the given order. ``df`` is read twice, so materialize it first.

    Each range partition numbers its own rows; only one count per partition is collected and broadcast.
    """
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    indexed_df = materialize(
        sorted_df.withColumn("_row", F.monotonically_increasing_id())
    )
    indexed_df = indexed_df.withColumn("_range", F.shiftright("_row", ROW_BITS))
    partition_counts = dict(sorted(indexed_df.groupBy("_range").count().collect()))
    offsets = accumulate(partition_counts.values(), initial=0)
    shifts = [
        (partition_id, offset - (partition_id << ROW_BITS))
        for partition_id, offset in zip(partition_counts, offsets)
    ]
    joined_df = indexed_df.join(
        F.broadcast(
            create_local_df(df.sparkSession, shifts, "_range long, _shift long")
        ),
        "_range",
    )
    return joined_df.select(
        *df.columns, (F.col("_row") + F.col("_shift")).alias("rank")
    )


def with_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    salt_by: str,
    *agg_exprs: Column,
    having: Column | None = None,
) -> DataFrame:
    """Add per-group aggregates to each row, using a salted join to handle high-cardinality, skewed ``keys``.

    Groups that fail ``having`` and rows with a null key are dropped.
    """
    salted_df, agg_df = _salt_and_aggregate(df, keys, salt_by, *agg_exprs)
    return _join_salted(
        salted_df, agg_df if having is None else agg_df.filter(having), keys, "inner"
    )


def with_lookup(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], salt_by: str
) -> DataFrame:
    """Left-join a lookup table that is too large to broadcast, salting the join to handle key skew in ``df``."""
    salted_df, agg_df = _salt_and_aggregate(df, keys, salt_by)
    return _join_salted(salted_df, agg_df.join(lookup_df, list(keys)), keys, "left")


def _salt_and_aggregate(
    df: DataFrame, keys: Sequence[str], salt_by: str, *agg_exprs: Column
) -> tuple[DataFrame, DataFrame]:
    """Assign each row one of 64 salts by hashing ``salt_by``, then aggregate each group and record its salts."""
    salted_df = df.withColumn("_salt", F.pmod(F.hash(salt_by), F.lit(64)))
    used_salts = F.struct(
        F.min("_salt").alias("lowest"),
        F.max("_salt").alias("highest"),
        F.bit_or(F.expr("shiftleft(1L, _salt)")).alias("bits"),
    )
    return salted_df, salted_df.groupBy(*keys).agg(
        *agg_exprs, used_salts.alias("_salts")
    )


def _join_salted(
    salted_df: DataFrame, agg_df: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Join on ``keys`` and salt, replicating each row of ``agg_df`` only for the salts its group uses.

    This avoids needless copies of small groups. Spark may split the join further.
    """
    salts = F.filter(
        F.sequence("_salts.lowest", "_salts.highest"),
        lambda salt: F.getbit("_salts.bits", salt) == 1,
    )
    replicated_df = agg_df.withColumn("_salt", F.explode(salts)).drop("_salts")
    return salted_df.join(replicated_df, [*keys, "_salt"], how).drop("_salt")


def semi_join_ids(df: DataFrame, ids: DataFrame) -> DataFrame:
    """Return rows whose ``id`` is in ``ids``. A Bloom filter drops most other rows before the shuffle."""
    return (
        _with_bloom_filter_flag(df, ids)
        .filter("_possible")
        .drop("_possible")
        .join(ids, "id", "left_semi")
    )


def anti_join_ids(df: DataFrame, ids: DataFrame) -> DataFrame:
    """Return rows whose ``id`` is not in ``ids``. A Bloom filter lets most skip the shuffle. Reads ``df`` twice."""
    flagged_df = _with_bloom_filter_flag(df, ids)
    false_positives = flagged_df.filter("_possible").join(ids, "id", "left_anti")
    return (
        flagged_df.filter("NOT _possible")
        .unionByName(false_positives)
        .drop("_possible")
    )


def _with_bloom_filter_flag(df: DataFrame, ids: DataFrame) -> DataFrame:
    """Flag rows whose ``id`` might be in ``ids``, using a broadcast single-hash Bloom filter.

    The filter size is capped, so beyond roughly ten million ids, increasingly many false positives reach the join.
    """
    id_hash = F.xxhash64(F.col("id").cast("long"))
    word_index = F.shiftrightunsigned(id_hash, 64 - FILTER_WORD_BITS).alias("_word")
    bit_mask = F.call_function(
        "shiftleft", F.lit(1).cast("long"), F.pmod(id_hash, F.lit(64)).cast("int")
    )
    bloom_filter = ids.groupBy(word_index).agg(F.bit_or(bit_mask).alias("_bits"))
    might_contain = F.zeroifnull("_bits").bitwiseAND(bit_mask) != 0
    joined_df = df.select("*", word_index).join(
        F.broadcast(bloom_filter), "_word", "left"
    )
    return joined_df.select(*df.columns, might_contain.alias("_possible"))


def assign_tiles(members: DataFrame, weight: Column, block_weight: int) -> DataFrame:
    """Assign the rows of each ``group`` to bounded-size tiles keyed by ``low`` and ``high``.

    Rows are hashed by ``id`` into blocks with a total weight of about ``block_weight``. A tile contains blocks
    ``low`` and ``high``, which may be the same, and each row carries its own ``block``. Every pair of rows in a
    group shares a tile unless both are ``settled``, so a group with few unsettled rows is only copied once.
    """
    is_settled = F.col("settled")
    num_unsettled_blocks = F.col("_open")
    num_settled_blocks = F.col("_closed")
    block_counts = [
        F.ceil(F.sum(F.when(condition, weight).otherwise(0)) / block_weight)
        for condition in (~is_settled, is_settled)
    ]
    members_with_counts = with_aggregates(
        members,
        ["group"],
        "id",
        block_counts[0].alias("_open"),
        block_counts[1].alias("_closed"),
        having=num_unsettled_blocks > 0,
    )
    id_hash = F.xxhash64("id")
    block = F.when(
        is_settled, num_unsettled_blocks + F.pmod(id_hash, num_settled_blocks)
    ).otherwise(F.pmod(id_hash, num_unsettled_blocks))
    num_paired_blocks = F.when(is_settled, num_unsettled_blocks).otherwise(
        num_unsettled_blocks + num_settled_blocks
    )
    paired_df = members_with_counts.select(
        *members.columns,
        block.alias("block"),
        F.explode(F.sequence(F.lit(0), num_paired_blocks - 1)),
    )
    return paired_df.withColumns(
        {"low": F.least("block", "col"), "high": F.greatest("block", "col")}
    ).drop("col")

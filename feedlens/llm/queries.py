"""Run each corpus operator with its default settings on a folder of ``<name>.parquet`` tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlens.lineage import new_scratch_dir
from feedlens.llm import (
    extraction,
    language,
    licenses,
    minhash,
    mixing,
    packing,
    projections,
    search,
    shards,
    toxicity,
)
from feedlens.llm.tokens import tokenize
from feedlens.llm.training import held_out

TOKENIZER_FILENAME = "word_bpe_49k.json"
EOS_TOKEN_ID = 2
SEQUENCE_LENGTH = 4096
SOURCE_WEIGHTS = (5, 2, 1)
QUERY_STRIDE = 50


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def get_tokenizer_path(folder: str | None = None) -> str:
    """Return the path of the default tokenizer in ``folder``, falling back to ``TOKENIZER_DIR``."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise RuntimeError(
            f"set TOKENIZER_DIR to the folder that holds {TOKENIZER_FILENAME}"
        )
    return os.path.join(folder, TOKENIZER_FILENAME)


def tokenize_and_chunk(documents: DataFrame) -> DataFrame:
    """Tokenize documents into chunks that fit in a sequence, with 32-bit token ids and their checksum."""
    chunks = packing.chunk_tokens(
        tokenize(documents, get_tokenizer_path(), EOS_TOKEN_ID), SEQUENCE_LENGTH
    )
    return chunks.select(
        "doc_id",
        "start",
        "length",
        F.crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "ids",
    )


def plan_default_mixture(sizes: DataFrame) -> DataFrame:
    """Plan a mixture of 150% of the total words, with round-robin weights 5, 2, 1 and at most two epochs per source."""
    return mixing.plan_mixture(
        sizes,
        mixing.assign_cyclic_weights(sizes, SOURCE_WEIGHTS),
        volume=1.5,
        max_epochs=2,
    )


def main_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the main text of each page, removing menus, ads and other boilerplate."""
    return extraction.extract_main_text(
        table(spark, folder, "pages").select("page_id", "url", "html")
    )


def predicted_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language with a model trained without the 20% holdout set (``held_out``)."""
    documents = table(spark, folder, "documents")
    model = language.fit(documents.filter(~held_out()))
    return language.predict_language(documents, model).select(
        "doc_id", held_out(), "lang_pred", "score"
    )


def embedding_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Return each vector's edge count and connected component at a cosine similarity threshold of 0.95."""
    return projections.near_duplicates(
        table(spark, folder, "embeddings"), projections.RandomProjections(cosine=0.95)
    )


def training_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as shuffled shards of 16-bit token ids, and return the records read back from the files."""
    layout = shards.ShardLayout(length=SEQUENCE_LENGTH, id_bytes=2)
    output_dir = new_scratch_dir(spark, "shards")
    chunks = shards.concatenate_and_chunk(
        table(spark, folder, "documents"), get_tokenizer_path(), EOS_TOKEN_ID, layout
    )
    shards.write_shards(chunks, output_dir, layout)
    return (
        shards.read_shards(spark, output_dir)
        .withColumn("ids_crc32", F.crc32("ids"))
        .drop("ids")
    )


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Pack document chunks into 4,096-token sequences and return each chunk's sequence and offset."""
    return packing.pack(
        tokenize_and_chunk(table(spark, folder, "documents")).drop("ids"),
        SEQUENCE_LENGTH,
    )


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top five neighbours by inner product for every 50th vector, quantizing in steps of 1/256."""
    vectors = search.quantize(table(spark, folder, "embeddings"), scale=256)
    return search.top_inner_products(
        vectors.filter(F.col("vec_id") % QUERY_STRIDE == 0), vectors, k=5
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's toxicity with a model trained without the 20% holdout labels (``held_out``)."""
    documents = table(spark, folder, "documents")
    model = toxicity.fit(documents, table(spark, folder, "labels").filter(~held_out()))
    return toxicity.score(documents, model).select(
        "doc_id", held_out(), "score", "predicted"
    )


def license_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Return the licenses that each document mentions or quotes."""
    return licenses.scan_licenses(table(spark, folder, "documents"))


def document_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's near-duplicate component, using four-word shingles and an 80% Jaccard threshold."""
    return minhash.find_near_duplicates(
        table(spark, folder, "documents"), minhash.MinHash(words=4, percent=80)
    )


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """Return the number of words each document contributes to the default mixture."""
    sizes = mixing.document_sizes(table(spark, folder, "documents"))
    return mixing.allocate_documents(sizes, plan_default_mixture(sizes))

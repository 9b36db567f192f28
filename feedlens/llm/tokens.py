"""Encode text as token ids using a Hugging Face ``tokenizers`` file.

Each document's ids are stored as one binary value of little-endian unsigned integers, ``id_bytes`` bytes each.
Spark can slice, concatenate and checksum these values without decoding individual ids.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from itertools import batched, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer, pre_tokenizers

from feedlens.llm.arrays import split_batches
from feedlens.llm.tables import sanitize_text

# Each distinct word is encoded once per ``VOCABULARY_BYTES`` of text. Other steps use ``MAX_BATCH_BYTES`` chunks.
VOCABULARY_BYTES = 32 * 1024 * 1024
MAX_BATCH_BYTES = 512 * 1024
WORDS_PER_CALL = 256

TOKENS_SCHEMA = "doc_id long, ids binary, doc_tokens long"

# Plain words contain only lowercase Latin letters, which normalization leaves unchanged.
# Punctuated words also allow uppercase letters and trailing punctuation.
PLAIN_WORD_PATTERN = "^[a-zß-öø-ÿ]+$"
TRAILING_PUNCTUATION_PATTERN = "[!-&(-/:;?]+$"
PUNCTUATED_WORD_PATTERN = f"^[A-Za-zÀ-ÖØ-öø-ÿ]+($|{TRAILING_PUNCTUATION_PATTERN})"
PROBE_TEXT = " It's a  Probe,\tof\nWORDS: 1234, déjà. (ends) Ça?! e.g., x's.\r\n"


def tokenize(
    documents: DataFrame, tokenizer_path: str, eos_id: int, id_bytes: int = 4
) -> DataFrame:
    """Return ``doc_id``, ``ids`` and ``doc_tokens`` for each input row. The last token id is always ``eos_id``.

    Null text is treated as empty and encodes to just ``eos_id``. Other columns are ignored.
    """
    encode = make_batch_encoder(
        documents.sparkSession, tokenizer_path, eos_id, id_bytes
    )
    return select_id_and_text(documents).mapInArrow(encode, TOKENS_SCHEMA)


def select_id_and_text(documents: DataFrame) -> DataFrame:
    return documents.select(F.col("doc_id").cast("long"), sanitize_text())


def make_batch_encoder(
    spark: SparkSession, tokenizer_path: str, eos_id: int, id_bytes: int
) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Build a ``mapInArrow`` function that encodes ``select_id_and_text`` output into ``TOKENS_SCHEMA`` batches.

    The tokenizer file is read only on the driver and then broadcast.
    """
    tokenizer = Tokenizer.from_file(tokenizer_path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    if (
        id_bytes not in (2, 4)
        or max(tokenizer.get_vocab_size() - 1, eos_id) >> 8 * id_bytes
    ):
        raise ValueError(f"id_bytes must be 2 or 4 and hold every id, not {id_bytes}")
    tokenizer_json_bc = spark.sparkContext.broadcast(tokenizer.to_str())

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        encoder = _Encoder(Tokenizer.from_str(tokenizer_json_bc.value), id_bytes)
        for batch in split_batches(batches, "text", VOCABULARY_BYTES, max_rows=1 << 20):
            chunks = list(split_batches([batch], "text", MAX_BATCH_BYTES))
            for chunk, ids in zip(chunks, encoder([chunk["text"] for chunk in chunks])):
                ids_with_eos = pc.binary_join_element_wise(
                    ids, eos_id.to_bytes(id_bytes, "little"), b""
                )
                token_counts = pc.divide(pc.binary_length(ids_with_eos), id_bytes)
                yield pa.record_batch(
                    {
                        "doc_id": chunk["doc_id"],
                        "ids": ids_with_eos,
                        "doc_tokens": token_counts,
                    }
                )
            pa.default_memory_pool().release_unused()

    return encode


class _Encoder:
    """Encodes each distinct word once if the tokenizer has an end-of-word suffix and ignores case and whitespace.

    Plain words then skip normalization by using the ``bare`` tokenizer. Falls back to encoding whole texts if
    word-level encoding is unsupported or gives a different result on ``PROBE_TEXT``.
    """

    def __init__(self, tokenizer: Tokenizer, id_bytes: int) -> None:
        self.tokenizer = tokenizer
        self.bare = Tokenizer(tokenizer.model)
        self.id_type = np.dtype(f"<u{id_bytes}")
        byte_level = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        self.bare.pre_tokenizer = pre_tokenizers.Sequence(
            [pre_tokenizers.WhitespaceSplit(), byte_level]
        )
        suffix = getattr(tokenizer.model, "end_of_word_suffix", None)
        self.ends_word = np.zeros(tokenizer.get_vocab_size(), bool)
        if suffix:
            self.ends_word[
                [
                    token_id
                    for token, token_id in tokenizer.get_vocab().items()
                    if token.endswith(suffix)
                ]
            ] = True
        has_added_words = any(
            not token.content.startswith("<")
            for token in tokenizer.get_added_tokens_decoder().values()
        )
        (probe_ids,) = _encode_by_distinct_word([pa.array([PROBE_TEXT])], self._words)
        self.wordwise = (
            bool(suffix)
            and not has_added_words
            and probe_ids.to_pylist() == self._each([PROBE_TEXT], tokenizer)
        )

    def __call__(self, chunks: list[pa.Array]) -> Iterator[pa.Array]:
        if self.wordwise:
            return _encode_by_distinct_word(chunks, self._words)
        return (
            pa.array(self._each(texts.to_pylist(), self.tokenizer), pa.binary())
            for texts in chunks
        )

    def _each(self, texts: list[str], tokenizer: Tokenizer) -> list[bytes]:
        encodings = tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [
            np.array(encoding.ids, self.id_type).tobytes() for encoding in encodings
        ]

    def _words(self, words: pa.Array) -> pa.Array:
        """Encode words, first lowercasing and splitting off trailing punctuation to avoid re-encoding variants."""
        normalized = pc.utf8_lower(
            pc.replace_substring_regex(words, TRAILING_PUNCTUATION_PATTERN, r" \0")
        )
        can_normalize = pc.match_substring_regex(words, PUNCTUATED_WORD_PATTERN)
        (ids,) = _encode_by_distinct_word(
            [pc.if_else(can_normalize, normalized, words)], self._parts
        )
        return ids

    def _parts(self, parts: pa.Array) -> pa.Array:
        is_alpha = pc.utf8_is_alpha(parts).to_numpy(zero_copy_only=False)
        is_plain = pc.match_substring_regex(parts, PLAIN_WORD_PATTERN).to_numpy(
            zero_copy_only=False
        )
        strategies = (
            (is_plain, self._together, self.bare),
            (is_alpha & ~is_plain, self._together, self.tokenizer),
            (~is_alpha, self._each, self.tokenizer),
        )
        encoded = np.empty(len(parts), object)
        for mask, encode, tokenizer in strategies:
            batches = batched(
                parts.filter(mask).to_numpy(zero_copy_only=False), WORDS_PER_CALL
            )
            encoded[mask] = np.fromiter(
                (ids for batch in batches for ids in encode(list(batch), tokenizer)),
                object,
            )
        return pa.array(encoded, pa.binary())

    def _together(self, words: list[str], tokenizer: Tokenizer) -> list[bytes]:
        """Encode words as one string and split the ids at end-of-word tokens.

        Falls back to encoding each word separately if the number of such tokens differs from the word count.
        """
        (ids,) = self._each([" ".join(words)], tokenizer)
        end_offsets = (
            np.flatnonzero(self.ends_word[np.frombuffer(ids, self.id_type)]) + 1
        ) * self.id_type.itemsize
        if len(end_offsets) != len(words):
            return self._each(words, tokenizer)
        return [ids[start:end] for start, end in pairwise([0, *end_offsets.tolist()])]


def _encode_by_distinct_word(
    chunks: list[pa.Array], encode: Callable[[pa.Array], pa.Array]
) -> Iterator[pa.Array]:
    """Yield token ids for each chunk of texts, calling ``encode`` once on the distinct words across all chunks."""
    chunk_words = [
        (words.offsets, words.flatten().dictionary_encode())
        for words in map(pc.ascii_split_whitespace, chunks)
    ]
    unified = (
        pa.chunked_array([dict_array.dictionary for _, dict_array in chunk_words])
        .combine_chunks()
        .dictionary_encode()
    )
    ids, start = encode(unified.dictionary), 0
    for offsets, dict_array in chunk_words:
        chunk_ids = ids.take(unified.indices.slice(start, len(dict_array.dictionary)))
        yield pc.binary_join(
            pa.ListArray.from_arrays(offsets, chunk_ids.take(dict_array.indices)), b""
        )
        start += len(dict_array.dictionary)

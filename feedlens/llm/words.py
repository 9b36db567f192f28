"""Vectorized 64-bit word hashing for batches of texts, without creating a Python object per word."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from feedlens.llm.arrays import lengths_to_offsets, concat_ranges

WHITE_SPACE = b" \t\n\v\f\r"
GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective bit mixer, to unsigned 64-bit integers."""
    mixed = values ^ (values >> np.uint64(30))
    mixed *= np.uint64(0xBF58476D1CE4E5B9)
    mixed ^= mixed >> np.uint64(27)
    mixed *= np.uint64(0x94D049BB133111EB)
    mixed ^= mixed >> np.uint64(31)
    return mixed


def combine_hashes(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Combine two arrays of hashes element-wise. The result depends on argument order."""
    return mix64(left * GOLDEN_RATIO + right)


class Words:
    """A batch of texts tokenized into a flat sequence of words. ``counts`` holds words per text (0 for null).

    A word is a maximal run of characters other than the ASCII ``separators``, which must include the space.
    """

    def __init__(self, texts: pa.Array, separators: bytes) -> None:
        terminated = pc.binary_join_element_wise(
            texts.cast(pa.string()).fill_null(""), "", " "
        )
        text_offsets = lengths_to_offsets(pc.binary_length(terminated).to_numpy())
        data = terminated.buffers()[2].to_pybytes()[: text_offsets[-1]] + b" " * 8
        in_word = np.frombuffer(
            data.translate(bytes(byte not in separators for byte in range(256))), bool
        )
        self.starts, ends = (
            np.flatnonzero(np.diff(in_word, prepend=False)).reshape(-1, 2).T
        )
        self.lengths, self.counts = ends - self.starts, np.diff(
            np.searchsorted(self.starts, text_offsets)
        )
        self.eight_bytes_at = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))

    def hashes(self, max_bytes: int | None = None) -> np.ndarray:
        """Hash each word, or its first ``max_bytes``, by summing position-dependent hashes of its 8-byte chunks."""
        lengths = self.lengths.clip(0, max_bytes)
        hashes = self._chunk_hashes(self.starts, lengths)
        long_words = np.flatnonzero(lengths > 8)
        extra_chunks = (lengths[long_words] - 1) // 8
        word_idx = np.repeat(long_words, extra_chunks)
        offsets = 8 * concat_ranges(np.ones_like(extra_chunks), extra_chunks)
        np.add.at(
            hashes,
            word_idx,
            self._chunk_hashes(
                self.starts[word_idx] + offsets, lengths[word_idx] - offsets
            ),
        )
        return hashes

    def _chunk_hashes(self, offsets: np.ndarray, bytes_left: np.ndarray) -> np.ndarray:
        excess_bits = (64 - 8 * np.minimum(bytes_left, 8)).astype(np.uint64)
        return combine_hashes(
            bytes_left.astype(np.uint64),
            mix64(self.eight_bytes_at[offsets] << excess_bits),
        )

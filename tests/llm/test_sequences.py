"""Round-trip tests for tokenization, packing and sharding, checked against the tokenizer's exact token IDs."""

import zlib
from collections import Counter
from pathlib import Path
from string import punctuation

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from feedlens.llm import packing, queries, shards, tokens
from feedlens.llm.cutting_stock import solve_cutting_stock
from feedlens.llm.shards import ShardLayout
from feedlens.llm.tables import SHUFFLE_CLEANUP_CONF
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_random_words,
    with_conflicting_columns,
)
from tests.support import rows

TEXTS = [*EDGE_CASE_TEXTS, "It's İ, e.g., é. <|endoftext|>. x"]
TEXTS += [" ".join(generate_random_words(7 * seed % 90, seed)) for seed in range(60)]


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(queries.get_tokenizer_path())


@pytest.fixture(scope="module")
def encoder(tokenizer):
    return tokens._Encoder(tokenizer, 4)


def encode_with_eos(tokenizer, text):
    return [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]


def unpack_token_ids(ids, id_bytes=4):
    return np.frombuffer(ids, f"<u{id_bytes}").tolist()


EDGE_CASE_CHARACTERS = st.sampled_from(
    [*" \t\n\x0b\x1c\x85\xa0.,'sİΣßé́1", "<|endoftext|>", "'re", "word"]
)


@given(
    st.lists(
        st.lists(EDGE_CASE_CHARACTERS | st.characters(codec="utf-8")).map("".join),
        min_size=1,
        max_size=4,
    )
)
@settings(deadline=None, max_examples=300)
def test_per_word_encoding_matches_tokenizer(tokenizer, encoder, texts):
    assert encoder.wordwise
    for encoded in encoder([pa.array(texts), pa.array(["skipped", *texts])[1:]]):
        assert [unpack_token_ids(ids) for ids in encoded.to_pylist()] == [
            encode_with_eos(tokenizer, text)[:-1] for text in texts
        ]


def test_encoding_matches_tokenizer_for_latin_letters_before_punctuation(
    tokenizer, encoder
):
    texts = [
        f"Ab{chr(code)}{punct} {chr(code)}{punct}{punct}s"
        for code in range(32, 384)
        for punct in [*punctuation, ""]
    ]
    (encoded,) = encoder([pa.array(texts)])
    assert [unpack_token_ids(ids) for ids in encoded.to_pylist()] == [
        encode_with_eos(tokenizer, text)[:-1] for text in texts
    ]


def test_whitespace_preserving_tokenizer_encodes_full_texts(spark):
    tokenizer_path = str(
        Path(queries.get_tokenizer_path()).with_name("byte_bpe_50k.json")
    )
    actual = rows(tokens.tokenize(make_documents_df(spark, TEXTS), tokenizer_path, 2))
    bpe_tokenizer = Tokenizer.from_file(tokenizer_path)
    assert [unpack_token_ids(ids) for _, ids, _ in actual] == [
        encode_with_eos(bpe_tokenizer, text) for text in TEXTS
    ]
    with pytest.raises(ValueError, match="hold every id"):
        tokens.tokenize(
            make_documents_df(spark, []), tokenizer_path, 70_000, id_bytes=2
        )


@given(st.dictionaries(st.integers(1, 40), st.integers(1, 10**9), max_size=12))
@settings(deadline=None)
def test_cutting_stock_plan_meets_demand_exactly(demand):
    packed_counts = Counter()
    for items, bins in solve_cutting_stock(demand, 40):
        assert bins > 0 and 0 < sum(size * count for size, count in items.items()) <= 40
        packed_counts.update({size: count * bins for size, count in items.items()})
    assert packed_counts == demand


def test_column_generation_beats_first_fit_on_its_worst_case():
    # First-fit decreasing needs 11,000 bins for this input (Johnson 1973).
    plan = solve_cutting_stock({51: 6_000, 27: 6_000, 26: 6_000, 23: 12_000}, 100)
    assert sum(pattern.bins for pattern in plan) == 9_000


def assert_contiguous_packing(packed_df, capacity):
    sequence_lengths = Counter()
    for sequence_id, offset, length in rows(
        packed_df, "sequence_id", "offset", "length"
    ):
        assert offset == sequence_lengths[sequence_id]
        sequence_lengths[sequence_id] += length
    assert (
        sorted(sequence_lengths) == list(range(len(sequence_lengths)))
        and max(sequence_lengths.values()) <= capacity
    )
    return sum(sequence_lengths.values()) / (capacity * len(sequence_lengths))


def test_packing_round_trips_every_row(spark, tokenizer):
    texts = [*TEXTS, "twice", "twice", "no id"]
    ids = [*range(len(TEXTS)), 900, 900, None]
    tokenized_df = tokens.tokenize(
        with_conflicting_columns(make_documents_df(spark, texts, ids=ids)),
        queries.get_tokenizer_path(),
        2,
    )
    packed_df = packing.pack(packing.chunk_tokens(tokenized_df, 128), 128, grain=1)
    assert assert_contiguous_packing(packed_df, 128) > 0.98

    sequences = {
        sequence_id: unpack_token_ids(buffer)
        for sequence_id, _, buffer in rows(
            packing.assemble_sequences(packed_df, 128, pad_id=7)
        )
    }
    restored = {}
    for doc_id, _, sequence_id, offset, length in rows(
        packed_df, "doc_id", "start", "sequence_id", "offset", "length"
    ):
        restored.setdefault(doc_id, []).extend(
            sequences[sequence_id][offset : offset + length]
        )
        sequences[sequence_id][offset : offset + length] = [7] * length
    assert restored == {
        doc_id: encode_with_eos(tokenizer, text) * ids.count(doc_id)
        for doc_id, text in zip(ids, texts)
    }
    assert all(sequence == [7] * 128 for sequence in sequences.values())
    assert rows(
        packing.pack(
            packing.chunk_tokens(tokenized_df.repartition(5), 128), 128, grain=1
        )
    ) == rows(packed_df)


def test_standard_packing_has_high_utilization_and_correct_checksums(
    spark, small_tables, tokenizer
):
    packed_df = queries.packed_pieces(spark, small_tables)
    expected = []
    for doc_id, text in rows(
        queries.table(spark, small_tables, "documents"), "doc_id", "text"
    ):
        ids = np.array(encode_with_eos(tokenizer, text), "<u4")
        for start in range(0, len(ids), 4096):
            expected.append(
                (
                    doc_id,
                    start,
                    len(ids[start:][:4096]),
                    zlib.crc32(ids[start:][:4096]),
                    len(ids),
                )
            )
    assert (
        rows(packed_df, "doc_id", "start", "length", "ids_crc32", "doc_tokens")
        == expected
    )
    assert assert_contiguous_packing(packed_df, 4096) > 0.97


@given(st.integers(1, 3_000), st.integers())
@settings(deadline=None)
def test_permutation_is_bijective(count, key):
    assert sorted(shards.permute(np.arange(count), count, key)) == list(range(count))


def test_permutation_depends_on_key_and_decorrelates_adjacent_indices():
    indices = np.arange(5_000)
    permuted_a, permuted_b = (shards.permute(indices, 10**12, key) for key in (1, 2))
    assert (
        np.abs(
            np.corrcoef([indices[1:], permuted_a[1:], permuted_a[:-1], permuted_b[1:]])
            - np.eye(4)
        ).max()
        < 0.05
    )


@pytest.mark.parametrize("step", [1, -1_000], ids=["consecutive ids", "scattered ids"])
def test_shards_store_token_stream_in_permuted_order(spark, tokenizer, tmp_path, step):
    layout = ShardLayout(length=100, per_shard=40, pad_id=9, key=5)
    ids = range(0, step * len(TEXTS), step)
    documents_df = with_conflicting_columns(
        make_documents_df(spark, TEXTS, ids=ids)
    ).orderBy("doc_id")
    chunks_df = shards.concatenate_and_chunk(
        documents_df, queries.get_tokenizer_path(), 2, layout
    )
    num_sequences = shards.write_shards(chunks_df, str(tmp_path), layout)

    stream = [
        token
        for _, text in sorted(zip(ids, TEXTS))
        for token in encode_with_eos(tokenizer, text)
    ]
    assert (
        num_sequences == -(-len(stream) // 100)
        and shards.read_layout(spark, str(tmp_path)) == layout
    )
    expected = []
    for sequence_id, slot in enumerate(
        shards.permute(np.arange(num_sequences), num_sequences, 5).tolist()
    ):
        (shard, offset), expected_ids = (
            layout.locate(slot),
            stream[100 * sequence_id :][:100],
        )
        (file,) = tmp_path.glob(f"records/shard={shard}/part-*")
        assert (
            np.fromfile(file, "<u2", 100, offset=offset).tolist()
            == (expected_ids + [9] * 100)[:100]
        )
        expected.append(
            (
                slot,
                shard,
                offset,
                sequence_id,
                len(expected_ids),
                np.array(expected_ids, "<u2").tobytes(),
            )
        )
    assert (
        sum(file.stat().st_size for file in tmp_path.glob("records/*/part-*"))
        == num_sequences * layout.stride
    )
    assert rows(shards.read_shards(spark, str(tmp_path))) == sorted(expected)
    assert (
        rows(shards.read_shards(spark, str(tmp_path), first_slot=55))
        == sorted(expected)[55:]
    )
    with pytest.raises(Exception, match="already exists"):
        shards.write_shards(chunks_df, str(tmp_path), layout)


def test_wave_count_does_not_affect_output_files_or_session_conf(spark, tmp_path):
    layout = ShardLayout(length=100, per_shard=20)
    original_cleanup = spark.conf.get(SHUFFLE_CLEANUP_CONF)
    chunks_df = shards.concatenate_and_chunk(
        make_documents_df(spark, TEXTS), queries.get_tokenizer_path(), 2, layout
    )

    def write_and_read_files(num_waves):
        shards.write_shards(chunks_df, f"{tmp_path}/{num_waves}", layout, num_waves)
        return sorted(
            (file.parent.name, file.read_bytes())
            for file in tmp_path.glob(f"{num_waves}/records/*/part-*")
        )

    single_wave_files = write_and_read_files(1)
    assert len(single_wave_files) > 3 and single_wave_files == write_and_read_files(3)
    assert spark.conf.get(SHUFFLE_CLEANUP_CONF) == original_cleanup
    with pytest.raises(ValueError, match="waves"):
        write_and_read_files(0)


def test_shards_preserve_duplicate_and_null_id_rows_with_or_without_packing(
    spark, tokenizer, tmp_path
):
    documents_df = make_documents_df(spark, ["a b", "a b", "c d e"], ids=[1, 1, None])
    tokenized_df = tokens.tokenize(
        documents_df, queries.get_tokenizer_path(), 2, id_bytes=2
    )
    expected = Counter(
        encode_with_eos(tokenizer, "a b") * 2 + encode_with_eos(tokenizer, "c d e")
    )
    chunks_by_strategy = {
        "joined": shards.concatenate_and_chunk(
            documents_df, queries.get_tokenizer_path(), 2, ShardLayout(length=8)
        ),
        "packed": packing.pack(packing.chunk_tokens(tokenized_df, 8, 2), 8, grain=1),
    }
    for strategy, chunks_df in chunks_by_strategy.items():
        assert (
            shards.write_shards(
                chunks_df, f"{tmp_path}/{strategy}", ShardLayout(length=8)
            )
            == 2
        )
        stored_rows = rows(shards.read_shards(spark, f"{tmp_path}/{strategy}"), "ids")
        assert (
            Counter(
                token for (ids,) in stored_rows for token in unpack_token_ids(ids, 2)
            )
            == expected
        )


def test_empty_input_produces_no_sequences(spark, tmp_path):
    documents_df = make_documents_df(spark, [])
    assert rows(packing.pack(queries.tokenize_and_chunk(documents_df))) == []
    assert (
        shards.write_shards(
            shards.concatenate_and_chunk(documents_df, queries.get_tokenizer_path(), 2),
            str(tmp_path),
        )
        == 0
    )
    assert rows(shards.read_shards(spark, str(tmp_path))) == []


def test_standard_shards_contain_all_documents(spark, small_tables, tokenizer):
    texts = rows(queries.table(spark, small_tables, "documents"), "doc_id", "text")
    stream = np.array(
        [token for _, text in texts for token in encode_with_eos(tokenizer, text)],
        "<u2",
    )
    sequences = np.split(stream, range(4096, len(stream), 4096))
    actual = rows(
        queries.training_shards(spark, small_tables),
        "sequence_id",
        "n_tokens",
        "ids_crc32",
    )
    assert actual == [
        (sequence_id, len(ids), zlib.crc32(ids))
        for sequence_id, ids in enumerate(sequences)
    ]

"""Tests for range coder round trips and for token files against the reference tokenizer."""

import random
import string
import zlib
from itertools import accumulate
from pathlib import Path
from unittest.mock import patch

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from quayside.llm import range_coder
from quayside.llm.arrays import Ragged, from_lists
from quayside.llm.batch_tokenizer import BatchTokenizer
from quayside.llm.jobs import (
    BYTE_TOKENIZER,
    export_token_files,
    read_table,
    tokenizer_file,
)
from quayside.llm.range_coder import MAX_BLOCK_IDS, decode_blocks, encode_blocks
from quayside.llm.token_files import (
    decode_file,
    decode_files,
    encode_file,
    read_token_files,
    write_token_files,
)
from tests.llm.corpus import generate_prose
from tests.support.building import create_df
from tests.support.compare import assert_rows_equal

SCHEMA = "doc_id bigint, text string, key string"


def tokenize_rows(
    rows: list[tuple], tokenizer_name: str = BYTE_TOKENIZER
) -> list[tuple]:
    """Return (key, start, n_tokens, bytes) for each (key, text) row. Rows must already be sorted."""
    tokenizer = Tokenizer.from_file(tokenizer_file(tokenizer_name))
    ids = [
        np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4"
        )
        for _, text in rows
    ]
    starts = accumulate(map(len, ids), initial=0)
    return [
        (key, start, len(tokens), tokens.tobytes())
        for (key, _), start, tokens in zip(rows, starts, ids)
    ]


def bits_per_id(ids: np.ndarray) -> float:
    return 8 * sum(map(len, encode_blocks(ids, 4096))) / len(ids)


@settings(deadline=None)
@given(
    st.lists(st.integers(0, 3) | st.integers(0, 300_000), max_size=200),
    st.integers(1, 120),
)
def test_range_coder_round_trips_ids(ids, block_size):
    assert (
        decode_blocks(encode_blocks(np.array(ids, np.uint32), block_size)).tolist()
        == ids
    )


def test_blocks_are_encoded_and_decoded_independently():
    ids = np.random.default_rng(1).zipf(1.3, 330_000) % 50_000
    blocks = encode_blocks(ids, 300)
    assert np.array_equal(decode_blocks(blocks), ids)
    assert np.array_equal(decode_blocks(blocks[1050:1051]), ids[315_000:315_300])
    assert encode_blocks(ids[315_000:315_300], 300) == blocks[1050:1051]


def test_decodes_variable_length_blocks_in_one_pass():
    rng = np.random.default_rng(5)
    parts = [rng.zipf(1.3, count) % 50_000 for count in (150_000, 1, 70, 299, 1000)]
    blocks = [block for ids in parts for block in encode_blocks(ids, 100)]
    with patch.object(
        range_coder, "_Predictor", wraps=range_coder._Predictor
    ) as predictor_spy:
        assert np.array_equal(decode_blocks(blocks), np.concatenate(parts))
    assert predictor_spy.call_count == 1


def test_batch_decoding_preserves_file_boundaries():
    files = [([None, 1], [[7] * 500, [3, 0]]), ([2], [[0]]), ([3], [list(range(90))])]
    rows = [
        (pa.array(keys), from_lists(pa.array(ids, pa.list_(pa.uint32()))))
        for keys, ids in files
    ]
    decoded = decode_files(encode_file(keys, ids, 200) for keys, ids in rows)
    assert [
        (keys.to_pylist(), ids.as_lists().to_pylist()) for keys, ids in decoded
    ] == files


def test_encoding_format_is_backward_compatible():
    """Existing files must stay readable, so any change to the encoded bytes requires a new magic number."""
    ids = np.arange(20_000) ** 2 // 7 % 1009 % 301
    blocks = encode_blocks(ids, 7000)
    assert zlib.crc32(b"".join(blocks)) == 493725458 and np.array_equal(
        decode_blocks(blocks), ids
    )


@pytest.mark.parametrize("distinct", [1, MAX_BLOCK_IDS])
def test_max_size_block_does_not_overflow_counts(distinct):
    ids = np.arange(MAX_BLOCK_IDS) % distinct
    assert np.array_equal(decode_blocks(encode_blocks(ids, MAX_BLOCK_IDS)), ids)


def test_each_context_order_improves_compression():
    rng = np.random.default_rng(2)
    assert bits_per_id(rng.choice(64, 4096, p=[0.9, *[0.1 / 63] * 63])) < 1.6
    assert bits_per_id(np.tile(rng.integers(0, 32, 64), 64)) < 1
    context_ids = rng.integers(0, 64, 2048)
    assert bits_per_id(np.column_stack([context_ids, context_ids + 64]).ravel()) < 6


def test_detects_corrupted_and_truncated_files():
    content = encode_file(
        pa.array([None, 5]),
        Ragged(np.arange(9, dtype=np.uint32), np.array([0, 4, 9])),
        5,
    )
    for offset in range(len(content)):
        # Deliberately flip a bit or truncate the file at this offset.
        for corrupted in (
            content[:offset] + bytes([content[offset] ^ 1]) + content[offset + 1 :],
            content[:offset],
        ):
            with pytest.raises(ValueError):
                decode_file(corrupted)


def test_word_splitting_preserves_token_ids():
    rng = random.Random(4)
    tokenizer_json = Path(tokenizer_file(BYTE_TOKENIZER)).read_text(encoding="utf-8")
    parts = [
        *string.punctuation,
        *" \n\ts7é",
        *["it", "ll", "'", " "] * 8,
        "<|endoftext|>",
    ]
    texts = ["".join(rng.choices(parts, k=rng.randrange(20))) for _ in range(5000)]
    expected = Tokenizer.from_str(tokenizer_json).encode_batch(
        texts, add_special_tokens=False
    )
    assert BatchTokenizer(tokenizer_json).encode(
        pa.array(texts)
    ).as_lists().to_pylist() == [encoding.ids for encoding in expected]
    assert BatchTokenizer(tokenizer_json).encode(
        pa.array([None, ""])
    ).as_lists().to_pylist() == [[], []]


def test_alphabetic_words_are_not_pretokenized_twice():
    tokenizer_json = Path(tokenizer_file(BYTE_TOKENIZER)).read_text(encoding="utf-8")
    text = " ".join(
        [
            "Größe",
            "привет",
            "漢字",
            *(f"word{letter}" for letter in string.ascii_letters),
        ]
    )
    with patch.object(BatchTokenizer, "_encoded", side_effect=AssertionError):
        ids = BatchTokenizer(tokenizer_json).encode(pa.array([text])).values
    assert (
        ids.tolist()
        == Tokenizer.from_str(tokenizer_json).encode(text, add_special_tokens=False).ids
    )


@pytest.mark.parametrize("added", [[], ["ell"]])
def test_ids_match_reference_for_unicode_characters_and_added_tokens(added):
    tokenizer = Tokenizer.from_file(tokenizer_file(BYTE_TOKENIZER))
    tokenizer.add_tokens(added)
    code_points = [*range(0xD800), *range(0xE000, 0x10100)]
    text = "hello" + "".join(f" a{chr(code_point)}s" for code_point in code_points)
    ids = BatchTokenizer(tokenizer.to_str()).encode(pa.array([text])).values
    assert ids.tolist() == tokenizer.encode(text, add_special_tokens=False).ids


@pytest.mark.parametrize("name", [BYTE_TOKENIZER, "word_bpe_49k.json"])
def test_files_contain_token_ids_in_key_order(spark, out, name):
    rng = random.Random(3)
    parts = [
        *"  \n\n!,.",
        "\u00a0",
        "\u2003",
        "\u0085",
        "\x1c",
        "it",
        "'s",
        "é",
        "漢",
        "7",
        "<|endoftext|>",
    ]
    texts = [
        None,
        "",
        generate_prose(rng, 3000),
        *("".join(rng.choices(parts, k=30)) for _ in range(300)),
    ]
    rows = [(None, "no key"), *[(-9, "repeated")] * 40, *enumerate(texts)]
    shuffled_df = create_df(
        spark, SCHEMA, [(*row, "clash") for row in rng.sample(rows, len(rows))]
    )
    write_token_files(
        shuffled_df, out.path, tokenizer_file(name), block_ids=200, file_ids=700
    )
    assert_rows_equal(read_token_files(spark, out.path), tokenize_rows(rows, name))
    assert len(out.names()) > 10


def test_empty_input_writes_only_manifest(spark, out):
    write_token_files(
        create_df(spark, SCHEMA, []), out.path, tokenizer_file(BYTE_TOKENIZER)
    )
    assert out.names() == ["manifest"] and read_token_files(spark, out.path).isEmpty()


def test_exports_sample_documents(spark, sample_dir):
    rows = sorted(
        read_table(spark, sample_dir, "documents").select("doc_id", "text").collect()
    )
    assert_rows_equal(
        export_token_files(spark, sample_dir),
        [(*row[:3], zlib.crc32(row[3])) for row in tokenize_rows(rows)],
    )

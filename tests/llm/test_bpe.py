import base64
import hashlib
import os
import struct
from pathlib import Path

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from arpent.errors import InvalidOptionError, MissingInputError
from arpent.frames import create_small_df
from arpent.llm import bpe
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_corpus,
    collect_sorted_by_id,
    random_texts,
    sample_rows,
)

BYTES = [bytes([byte]) for byte in range(256)]


def ranked(tokens: list[bytes]) -> dict[bytes, int]:
    return {token: rank for rank, token in enumerate(tokens)}


def reference_encoder(ranks: dict[bytes, int]):
    encoding = tiktoken.Encoding(
        "test", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return encoding.encode_ordinary


def test_token_ids_match_tiktoken_and_round_trip(spark, sample_dir):
    lines = (
        Path(os.environ["TOKENIZER_DIR"], bpe.DEFAULT_VOCABULARY)
        .read_text()
        .splitlines()
    )
    encode = reference_encoder(
        {base64.b64decode(token): int(rank) for token, rank in map(str.split, lines)}
    )
    fragments = [
        " ",
        "\n",
        "'s",
        "'LL",
        "the",
        "é",
        "٣",
        "1",
        "...",
        " ",
        "\x1f",
        "漢",
        "<|endoftext|>",
        "aa",
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *random_texts(fragments, 400, 30, ""),
        *(row["text"] for row in sample_rows(sample_dir)),
    ]
    tokenizer = bpe.load_tokenizer(spark)
    actual = collect_sorted_by_id(
        bpe.detokenize(bpe.tokenize(make_corpus(spark, texts), tokenizer), tokenizer)
    )
    for text, row in zip((text or "" for text in texts), actual, strict=True):
        expected_ids = encode(text)
        assert (row.text, row.token_ids, row.n_tokens) == (
            text,
            expected_ids,
            len(expected_ids),
        )
        assert (
            row.ids_sha256
            == hashlib.sha256(
                struct.pack(f"<{len(expected_ids)}I", *expected_ids)
            ).hexdigest()
        )
        assert row.decoded_sha256 == hashlib.sha256(text.encode()).hexdigest()


@settings(deadline=None, database=None, max_examples=200)
@given(
    st.lists(
        st.text("ab", min_size=2, max_size=5).map(str.encode), unique=True, max_size=25
    ),
    st.lists(st.text("aab ", max_size=40), min_size=1, max_size=5),
)
def test_encode_matches_tiktoken_for_arbitrary_merge_ranks(tokens, texts):
    ranks = ranked(BYTES + tokens)
    assert bpe.Tokenizer(ranks).encode(pa.array(texts)).to_pylist() == list(
        map(reference_encoder(ranks), texts)
    )


def test_invalid_token_ids_decode_to_replacement_character(spark):
    token_rows = enumerate([None, [], [97, None, -1, 999, 98], [0xC3, 0xA9, 0xC3]])
    encoded_df = create_small_df(spark, token_rows, "doc_id int, token_ids array<int>")
    decoded_df = bpe.detokenize(encoded_df, bpe.Tokenizer(ranked(BYTES)))
    assert [row.text for row in collect_sorted_by_id(decoded_df)] == [
        None,
        "",
        "a���b",
        "é�",
    ]


def test_rejects_missing_or_incomplete_vocabulary(spark, out):
    with pytest.raises(MissingInputError):
        bpe.load_tokenizer(spark, out)
    with pytest.raises(InvalidOptionError):
        bpe.Tokenizer(ranked(BYTES[1:]))

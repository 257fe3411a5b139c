"""Byte-level BPE encoding and decoding with a pretrained vocabulary.

Each task pre-tokenizes its texts into words and applies the merges to all distinct words in a batch, so a word is
encoded once rather than per occurrence. Texts and tokens are never shuffled.
"""

import base64
import hashlib
import os
from array import array
from collections import defaultdict
from collections.abc import Mapping
from itertools import count
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from arpent.errors import InvalidOptionError, MissingInputError
from arpent.llm.arrays import lengths_to_offsets, build_struct_array
from arpent.llm.columns import PassthroughColumns
from arpent.llm.merge_replay import MergeTable, MergeReplay
from arpent.llm.tasks import map_slices, share, iter_slices
from arpent.sources import files

# Pre-tokenization regex for the GPT-2 family of vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
DEFAULT_VOCABULARY = "byte_bpe_multi_50k.tiktoken"

# Bytes of text per merge pass. Each pass iterates over all ranks, so larger slices amortise that cost.
_ENCODE_SLICE_BYTES = 8 * 1024 * 1024
_DECODE_SLICE_TOKENS = 500_000
_TOKENIZED_SCHEMA = "struct<token_ids: array<int>, n_tokens: bigint, ids_sha256: string, decoded_sha256: string>"


class Tokenizer:
    """Byte-level BPE tokenizer. A token's rank is also its ID, and each match of `pattern` is encoded separately."""

    def __init__(self, ranks: Mapping[bytes, int], pattern: str = SPLIT_PATTERN):
        if not all(bytes([byte]) in ranks for byte in range(256)):
            raise InvalidOptionError(
                "A byte-level vocabulary needs a token for each of the 256 bytes."
            )
        self._pattern = regex.compile(pattern)
        if self._pattern.groups:
            raise InvalidOptionError(
                "The split pattern must not have capturing groups."
            )
        self._byte_ranks = np.array(
            [ranks[bytes([byte])] for byte in range(256)], np.int32
        )
        self._merges = MergeTable(ranks)
        id_to_token = {rank: token for token, rank in ranks.items()}
        self._tokens = pa.array(
            map(id_to_token.get, range(max(id_to_token) + 1)), pa.binary()
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text as a list of token IDs."""
        words, word_indices, word_counts = self._split(texts)
        encoded = (
            MergeReplay(*self._first_tokens(words), self._merges)
            .run()
            .take(word_indices)
        )
        return pa.ListArray.from_arrays(
            encoded.offsets.take(lengths_to_offsets(word_counts)), encoded.values
        )

    def decode(self, ids: pa.ListArray) -> pa.BinaryArray:
        """Decode each list of token IDs to bytes. Null or unknown IDs become U+FFFD; null lists stay null."""
        flat_ids = ids.flatten()
        is_in_range = pc.and_(
            pc.greater_equal(flat_ids, 0), pc.less(flat_ids, len(self._tokens))
        )
        tokens = self._tokens.take(pc.if_else(is_in_range, flat_ids, None)).fill_null(
            "\ufffd".encode()
        )
        offsets = lengths_to_offsets(
            pc.list_value_length(ids).fill_null(0).to_numpy()
        ).astype(np.int32)
        return pc.binary_join(
            pa.ListArray.from_arrays(offsets, tokens, mask=ids.is_null()), b""
        )

    def _split(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray, list[int]]:
        """Pre-tokenize texts. Return the distinct words, each occurrence's index into them, and word counts per text."""
        word_to_index = defaultdict(count().__next__)
        word_indices = array("i")
        word_counts = []
        for text in texts:
            words = self._pattern.findall(text.as_py(), concurrent=False)
            word_indices.fromlist(list(map(word_to_index.__getitem__, words)))
            word_counts.append(len(words))
        return (
            pa.array(map(str.encode, word_to_index), pa.binary()),
            np.asarray(word_indices),
            word_counts,
        )

    def _first_tokens(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the initial tokens (one per byte) and the token count of each word.

        A word already in the vocabulary becomes a single token, even if no sequence of merges produces it.
        """
        whole_word_ids = pc.index_in(words, self._tokens)
        masked_words = pc.if_else(whole_word_ids.is_valid(), b"?", words)
        lengths = pc.binary_length(masked_words).to_numpy()
        tokens = self._byte_ranks[
            np.frombuffer(b"".join(masked_words.to_numpy(False)), np.uint8)
        ]
        tokens[
            lengths_to_offsets(lengths)[:-1][whole_word_ids.is_valid().to_numpy(False)]
        ] = whole_word_ids.drop_null().to_numpy()
        return tokens, lengths


def load_tokenizer(
    spark: SparkSession, path: str | None = None, pattern: str = SPLIT_PATTERN
) -> Tokenizer:
    """Load a tokenizer from a tiktoken file with one base64 token and its rank per line.

    Defaults to the multilingual vocabulary in TOKENIZER_DIR.
    """
    if path is None and "TOKENIZER_DIR" in os.environ:
        path = (
            f"file://{Path(os.environ['TOKENIZER_DIR'], DEFAULT_VOCABULARY).absolute()}"
        )
    if path is None or not files.exists(spark, path):
        raise MissingInputError(
            f"Vocabulary not found: {path or 'give its path or set TOKENIZER_DIR'}"
        )
    fields = files.read_text(spark, path).split()
    return Tokenizer(
        dict(zip(map(base64.b64decode, fields[0::2]), map(int, fields[1::2]))), pattern
    )


def tokenize(docs: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Encode `text` without special-token handling, then decode the IDs to allow round-trip verification.

    Adds `token_ids`, `n_tokens`, `ids_sha256` (hash of the IDs as little-endian 32-bit integers) and `decoded_sha256`
    (hash of the decoded bytes, which should equal the hash of the text). Null text is treated as empty and produces
    no tokens. Duplicate rows get identical results.
    """
    passthrough = PassthroughColumns(docs, "text")
    shared_tokenizer = share(docs.sparkSession, tokenizer)

    def round_trip(texts: pa.Array) -> pa.StructArray:
        ids = shared_tokenizer.value.encode(texts)
        decoded = (
            raw
            for chunk in iter_slices(ids, _DECODE_SLICE_TOKENS)
            for raw in shared_tokenizer.value.decode(chunk).to_pylist()
        )
        return build_struct_array(
            token_ids=ids,
            n_tokens=pc.list_value_length(ids),
            ids_sha256=pa.array(
                hashlib.sha256(doc_tokens.values.to_numpy().astype("<u4")).hexdigest()
                for doc_tokens in ids
            ),
            decoded_sha256=pa.array(hashlib.sha256(raw).hexdigest() for raw in decoded),
        )

    tokens = map_slices(round_trip, _TOKENIZED_SCHEMA, limit=_ENCODE_SLICE_BYTES)
    return passthrough.restore_fields(
        passthrough.rows.withColumn("tokens", tokens), "tokens"
    )


def detokenize(df: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Decode `token_ids` into a `text` column. Null stays null; unknown IDs and invalid UTF-8 become U+FFFD."""
    passthrough = PassthroughColumns(df, "token_ids")
    shared_tokenizer = share(df.sparkSession, tokenizer)
    decoded = map_slices(
        lambda ids: shared_tokenizer.value.decode(ids),
        "binary",
        col("token_ids"),
        _DECODE_SLICE_TOKENS,
    )
    return passthrough.restore(
        passthrough.rows.withColumn("decoded", decoded),
        text="make_valid_utf8(string(decoded))",
    )

"""Exact token counting with a byte-level BPE vocabulary.

The tokenizer first splits a text into pre-tokens and never merges across them. Regardless of context,
it always splits where a space or line feed follows a printable ASCII character. The *segments*
between these boundaries can therefore be counted independently.
"""

import base64
import itertools
import os
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyarrow.compute import utf8_length
from pyspark import Broadcast
from pyspark.sql import Column, SparkSession

from halfstar.llm.batches import map_texts

# The published pre-tokenization pattern for the GPT-2 family of vocabularies.
PRE_TOKENIZER_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
DEFAULT_VOCABULARY = "byte_bpe_50k.tiktoken"

# tiktoken's pre-tokenizer overflows its stack on a million spaces, so very long texts are pre-tokenized in Python.
_MAX_UNSPLIT_LENGTH = 500_000


def resolve_vocabulary_path(path: str | None = None) -> str:
    """Return the path of an existing tiktoken rank file: `path`, or `DEFAULT_VOCABULARY` in `TOKENIZER_DIR`."""
    if path is None and "TOKENIZER_DIR" in os.environ:
        path = os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
    if path is None or not os.path.isfile(path):
        hint = f"Pass the path of a tiktoken rank file, or set TOKENIZER_DIR to a folder with {DEFAULT_VOCABULARY}."
        raise FileNotFoundError(f"{path} is not a file. {hint}" if path else hint)
    return path


def read_ranks(path: str | None = None) -> dict[bytes, int]:
    """Read the token ranks from the file located by `resolve_vocabulary_path`."""
    lines = Path(resolve_vocabulary_path(path)).read_bytes().splitlines()
    return {
        base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)
    }


def broadcast_vocabulary(spark: SparkSession, path: str | None = None) -> Broadcast:
    """Broadcast the token ranks to the executors. The rank file only needs to exist on the driver."""
    return spark.sparkContext.broadcast(read_ranks(path))


class Segments(NamedTuple):
    """Segment `sizes` as (characters, tokens). The segments of text `i` are `sizes[bounds[i]:bounds[i + 1]]`."""

    bounds: np.ndarray
    sizes: np.ndarray


class TokenCounter:
    """Counts tokens, treating special token strings as ordinary text."""

    def __init__(self, ranks: dict[bytes, int]) -> None:
        self._of_text, self._of_pre_token = (
            tiktoken.Encoding(
                "counter", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
            )
            for pattern in (PRE_TOKENIZER_PATTERN, "(?s).+")
        )
        self._token_bytes = np.bincount(
            list(ranks.values()), list(map(len, ranks))
        ).astype(np.int64)

    def segments(self, texts: pa.Array) -> Segments:
        """Split non-null texts into segments and count the characters and tokens in each."""
        text_bytes = texts.cast(pa.binary()).to_pylist()
        data = np.frombuffer(b"".join(text_bytes), np.uint8)
        text_offsets = np.cumsum([0, *map(len, text_bytes)])
        is_boundary = np.zeros(len(data) + 1, bool)
        before, after = data[:-1], data[1:]
        is_boundary[1:-1] = (
            (before >= ord("!"))
            & (before <= ord("~"))
            & ((after == ord(" ")) | (after == ord("\n")))
        )
        is_boundary[text_offsets] = True
        boundaries = np.flatnonzero(is_boundary)

        segment_texts = pa.LargeStringArray.from_buffers(
            len(boundaries) - 1, pa.py_buffer(boundaries), pa.py_buffer(data)
        )
        tokens = np.concatenate([self._encode(text) for text in texts.to_pylist()])
        token_offsets = np.searchsorted(
            np.cumsum(self._token_bytes[tokens]), boundaries, "right"
        )
        return Segments(
            np.searchsorted(boundaries, text_offsets),
            np.column_stack([utf8_length(segment_texts), np.diff(token_offsets)]),
        )

    def count(self, texts: pa.Array) -> np.ndarray:
        """Return the number of tokens in each text."""
        return np.array([len(self._encode(text)) for text in texts.to_pylist()])

    def _encode(self, text: str) -> np.ndarray:
        if len(text) <= _MAX_UNSPLIT_LENGTH:
            return self._of_text.encode_to_numpy(text, disallowed_special=())
        encoded = (
            self._of_pre_token.encode_ordinary(match[0])
            for match in regex.finditer(PRE_TOKENIZER_PATTERN, text)
        )
        return np.fromiter(itertools.chain.from_iterable(encoded), np.uint32)


def token_count(text: Column | str, vocabulary: Broadcast) -> Column:
    """Return the number of tokens in the whole text, or 0 if it is null or empty."""
    return map_texts(text, lambda: TokenCounter(vocabulary.value).count, "LONG")

"""Vectorized word splitting and n-gram hashing for batches of texts, processed in chunks of bounded size."""

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa

_PIECE_BYTES = 2**19
_REST_OF_WORD = re.compile(rb"\x01+|\x02+|")


def build_byte_classes(first: bytes, second: bytes = rb"(?!)") -> bytes:
    """Map each byte to the first pattern (1 or 2) that matches its lowercase form, or to 0 for a separator."""
    lowered = (bytes([byte]).lower() for byte in range(256))
    return bytes(
        1 if re.match(first, byte) else 2 if re.match(second, byte) else 0
        for byte in lowered
    )


# Byte class tables for splitting. A word is a maximal run of bytes of one class; non-ASCII characters count as letters.
NON_WHITESPACE = build_byte_classes(rb"[^\x20\x09-\x0D]")
LETTERS_AND_DIGITS = build_byte_classes(rb"[0-9a-z\x80-\xFF]")
WORDS_AND_PUNCTUATION = build_byte_classes(rb"[0-9a-z\x80-\xFF]", rb"[!-~]")


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Return the SplitMix64 hash of each unsigned 64-bit value."""
    mixed = values + np.uint64(0x9E3779B97F4A7C15)
    for shift, multiplier in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        mixed ^= mixed >> np.uint64(shift)
        mixed *= np.uint64(multiplier)
    mixed ^= mixed >> np.uint64(31)
    return mixed


@dataclass(frozen=True)
class Words:
    """The concatenated words of a batch of texts, ASCII-lowercased. Word `i` is `letters[offsets[i]:offsets[i + 1]]`.

    `counts` holds the word count of each text. The last text may be only a chunk: `n_before` of its words were in
    earlier chunks, and the final `n_ahead` words are lookahead that is repeated at the start of the next chunk.
    """

    letters: np.ndarray
    offsets: np.ndarray
    counts: np.ndarray
    n_before: int = 0
    n_ahead: int = 0

    @classmethod
    def split(cls, texts: pa.Array, byte_classes: bytes) -> "Words":
        """Split whole non-null texts into words using one of this module's byte class tables."""
        return cls(*_split_words(texts.cast(pa.binary()).to_pylist(), byte_classes))

    @classmethod
    def in_pieces(
        cls, texts: pa.Array, byte_classes: bytes, reach: int = 0
    ) -> Iterator["Words"]:
        """Split a slice from `slice_batch`, processing its last text (the only one that can be long) in 512 KiB chunks.

        Each word is in the `own` range of exactly one chunk, which also includes the next `reach` words as lookahead.
        """
        *short_texts, last_text = texts.cast(pa.binary()).to_pylist()
        class_ids = last_text.translate(byte_classes)
        start = 0
        n_before = 0
        lookahead = []
        while True:
            end = _REST_OF_WORD.match(class_ids, start + _PIECE_BYTES).end()
            letters, offsets, counts = _split_words(
                [*short_texts, b" ".join([*lookahead, last_text[start:end]])],
                byte_classes,
            )
            chunk = cls(
                letters,
                offsets,
                counts,
                n_before,
                min(reach, counts[-1]) if end < len(last_text) else 0,
            )
            yield chunk
            if end == len(last_text):
                return
            lookahead = (
                chunk.spellings[chunk.own.stop :].cast(pa.large_binary()).to_pylist()
            )
            short_texts = [b""] * len(short_texts)
            start = end
            n_before = n_before + chunk.own_counts[-1]

    def __len__(self) -> int:
        return len(self.offsets) - 1

    @property
    def own(self) -> slice:
        """The slice of words that excludes the lookahead."""
        return slice(len(self) - self.n_ahead)

    @property
    def own_counts(self) -> np.ndarray:
        """The word count of each text, excluding the lookahead."""
        return np.append(self.counts[:-1], self.counts[-1] - self.n_ahead)

    @property
    def spellings(self) -> pa.Array:
        """The words as an Arrow string array."""
        return pa.LargeStringArray.from_buffers(
            len(self), pa.py_buffer(self.offsets), pa.py_buffer(self.letters)
        )

    @cached_property
    def hashes(self) -> np.ndarray:
        """The hash of each word, computed as a sum over its bytes so that very long words can be hashed in chunks."""
        hashes = np.zeros(len(self), np.uint64)
        for low in range(0, len(self.letters), 2 * _PIECE_BYTES):
            high = min(low + 2 * _PIECE_BYTES, len(self.letters))
            first = np.searchsorted(self.offsets, low, "right") - 1
            end = np.searchsorted(self.offsets, high)
            bounds = self.offsets[first : end + 1].clip(low, high)
            byte_positions = np.arange(low, high) - np.repeat(
                self.offsets[first:end], np.diff(bounds)
            )
            byte_hashes = splitmix64(
                (byte_positions << 8 | self.letters[low:high]).view(np.uint64)
            )
            hashes[first:end] += np.add.reduceat(byte_hashes, bounds[:-1] - low)
        return hashes

    @cached_property
    def owners(self) -> np.ndarray:
        """The index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    @cached_property
    def remaining(self) -> np.ndarray:
        """For each word, the number of words left in its text within this chunk, including the word itself."""
        return np.cumsum(self.counts)[self.owners] - np.arange(len(self))

    @property
    def positions(self) -> np.ndarray:
        """The zero-based position of each word in its full text."""
        return (
            self.counts[self.owners]
            - self.remaining
            + self.n_before * (self.owners == len(self.counts) - 1)
        )

    def gram_hashes(self, word_offsets: Iterable[int]) -> np.ndarray:
        """Hash the n-gram at `word_offsets` from each word, e.g. (0, 1) for bigrams or (0, 2) for skip-grams.

        Offsets past the end of a text use an end-of-text sentinel, so n-grams never span two texts.
        """
        grams = np.zeros_like(self.hashes)
        for offset in word_offsets:
            grams = splitmix64(
                grams
                + np.roll(self.hashes, -offset) * (self.remaining > offset)
                + np.uint64(offset)
            )
        return grams


def _split_words(
    texts: list[bytes], byte_classes: bytes
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    joined = b" ".join(texts).lower()
    class_ids = np.frombuffer(joined.translate(byte_classes), np.uint8)
    is_word_byte = class_ids != 0
    is_word_start = is_word_byte & (np.diff(class_ids, prepend=np.uint8(0)) != 0)
    cumulative_counts = np.searchsorted(
        np.flatnonzero(is_word_start), np.cumsum([len(text) + 1 for text in texts])
    )
    letters = np.frombuffer(joined, np.uint8)[is_word_byte]
    return (
        letters,
        np.append(np.flatnonzero(is_word_start[is_word_byte]), len(letters)),
        np.diff(cumulative_counts, prepend=0),
    )

"""Vectorized word tokenization for batches of UTF-8 encoded texts. Only ASCII bytes act as separators."""

from collections.abc import Iterable, Sequence
from functools import cached_property

import numpy as np
import xxhash

from loglocus.llm.arrays import (
    lengths_to_offsets,
    lengths_to_parent_indices,
    ranges,
    splitmix64,
    to_binary,
)

WHITE_SPACE = b" \t\n\x0b\x0c\r"
NOT_ALPHANUMERIC = bytes(code for code in range(128) if not chr(code).isalnum())

# Use the same seed as Spark's xxhash64 so that string hashes match.
_SPARK_HASH_SEED = 42
# Base of the polynomial rolling hash over words. It is odd, so it is invertible modulo 2**64.
_HASH_BASE = 0x9E3779B97F4A7C15


def hash_strings(strings: Iterable[bytes]) -> np.ndarray:
    """Hash each string, matching Spark's ``xxhash64``."""
    return np.fromiter(
        (xxhash.xxh64_intdigest(string, _SPARK_HASH_SEED) for string in strings),
        np.uint64,
    ).view(np.int64)


class TokenizedTexts:
    """Dictionary-encoded words, indexed across a batch. Text ``i`` spans words ``bounds[i]:bounds[i + 1]``.

    Word ``w`` is ``vocabulary[codes[w]]``, with ASCII letters lowercased unless ``keep_case`` is set.
    Its source bytes are ``joined[starts[w]:ends[w]]``; ``joined`` has a newline before and after each text.
    """

    def __init__(
        self,
        texts: Sequence[bytes],
        separators: bytes = WHITE_SPACE,
        keep_case: bool = False,
    ):
        self.joined = b"\n".join([b"", *texts, b""])
        in_word = np.frombuffer(
            self.joined.translate(bytes(code not in separators for code in range(256))),
            bool,
        )
        word_boundaries = np.flatnonzero(in_word[1:] != in_word[:-1]) + 1
        self.starts = word_boundaries[0::2]
        self.ends = word_boundaries[1::2]
        self.text_starts = (
            lengths_to_offsets(np.array([len(text) + 1 for text in texts], np.int64))
            + 1
        )
        self.bounds = np.searchsorted(self.starts, self.text_starts)
        self.counts = np.diff(self.bounds)
        word_bytes = (self.joined if keep_case else self.joined.lower()).translate(
            None, separators
        )
        encoded = to_binary(
            np.frombuffer(word_bytes, np.uint8), self.ends - self.starts
        ).dictionary_encode()
        self.vocabulary = encoded.dictionary
        self.codes = encoded.indices.to_numpy()

    @cached_property
    def vocabulary_hashes(self) -> np.ndarray:
        """The hash of each distinct word."""
        return hash_strings(self.vocabulary.to_numpy(zero_copy_only=False))

    def text_of(self, word_indices: np.ndarray) -> np.ndarray:
        """Return the index of the text containing each word."""
        return np.searchsorted(self.bounds, word_indices, side="right") - 1

    def line_bounds(self) -> np.ndarray:
        """Return word offsets like ``bounds``, but per line, skipping lines without words."""
        newline_offsets = np.flatnonzero(
            np.frombuffer(self.joined, np.uint8) == ord("\n")
        )
        return np.unique(np.searchsorted(self.starts, newline_offsets))

    def run_hashes(self, starts: np.ndarray, lengths: np.ndarray | int) -> np.ndarray:
        """Return a 64-bit hash of each word span that depends only on its words and their order."""
        prefix_sums, inverse_powers = self._polynomial
        return splitmix64(
            (prefix_sums[starts + lengths] - prefix_sums[starts])
            * inverse_powers[starts]
        )

    def shingles(
        self, starts: np.ndarray, lengths: np.ndarray, width: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the hashes of all ``width``-word shingles in each span, and the shingle count per span.

        A span shorter than ``width`` yields one shingle, and an empty span yields none.
        """
        counts = np.maximum(lengths - width + 1, np.minimum(lengths, 1))
        return (
            self.run_hashes(
                ranges(starts, counts),
                np.minimum(lengths, width)[lengths_to_parent_indices(counts)],
            ),
            counts,
        )

    @cached_property
    def _polynomial(self) -> tuple[np.ndarray, np.ndarray]:
        powers, inverse_powers = (
            np.cumprod(np.full(len(self.codes), base, np.uint64))
            for base in (_HASH_BASE, pow(_HASH_BASE, -1, 2**64))
        )
        terms = self.vocabulary_hashes.view(np.uint64)[self.codes] * powers
        return np.cumulative_sum(terms, include_initial=True), inverse_powers

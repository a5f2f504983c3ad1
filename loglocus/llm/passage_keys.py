"""Hash keys for detecting duplicate text: MinHash LSH bands for lines, and minimizers for sliding word windows."""

from dataclasses import dataclass
from typing import NamedTuple, Self

import numpy as np

from loglocus.llm.arrays import mark_run_starts, lengths_to_offsets, ranges, splitmix64
from loglocus.llm.words import TokenizedTexts


@dataclass(frozen=True)
class LshBanding:
    """LSH banding for a MinHash signature of ``bands`` times ``rows`` values. Sets collide if any band matches."""

    bands: int
    rows: int

    @classmethod
    def tuned(
        cls, threshold: float, target_recall: float, max_hashes: int
    ) -> Self | None:
        """Return the most selective banding within ``max_hashes`` with ``target_recall`` at ``threshold``, or None."""
        for rows in range(max_hashes, 0, -1):
            for bands in range(1, max_hashes // rows + 1):
                if cls(bands, rows).collision_chance(threshold) >= target_recall:
                    return cls(bands, rows)
        return None

    def collision_chance(self, similarity: float) -> float:
        """Return the collision probability for two sets with the given Jaccard similarity."""
        return 1 - (1 - similarity**self.rows) ** self.bands

    def keys(self, tokens: np.ndarray, set_sizes: np.ndarray) -> np.ndarray:
        """Return one row of band hashes per token set. Sets are consecutive in ``tokens`` and must be non-empty."""
        offsets = lengths_to_offsets(set_sizes)
        return self.keys_between(tokens, offsets[:-1], offsets[1:])

    def keys_between(
        self, tokens: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> np.ndarray:
        """Return one row of band hashes per token range. Ranges may overlap but must be sorted and non-empty."""
        tokens = np.pad(tokens, (0, 1))
        boundaries = np.column_stack([starts, ends]).ravel()
        multipliers = (
            splitmix64(np.arange(1, self.bands * self.rows + 1)).reshape(
                self.bands, self.rows
            )
            | 1
        )
        keys = np.zeros((len(starts), self.bands), np.int64)
        for band, band_multipliers in enumerate(multipliers):
            for multiplier in band_multipliers:
                keys[:, band] = (
                    splitmix64(keys[:, band])
                    + np.minimum.reduceat(tokens * multiplier, boundaries)[::2]
                )
        return keys


class Paragraphs(NamedTuple):
    """Long lines, with each one's first word index and word count, the flattened shingles, and shingles per line."""

    firsts: np.ndarray
    lengths: np.ndarray
    shingles: np.ndarray
    shingle_counts: np.ndarray

    @classmethod
    def of(cls, words: TokenizedTexts, min_words: int, shingle_size: int) -> Self:
        """Extract and shingle the lines that have at least ``min_words`` words."""
        bounds = words.line_bounds()
        is_long = np.diff(bounds) >= min_words
        starts = bounds[:-1][is_long]
        lengths = np.diff(bounds)[is_long]
        return cls(starts, lengths, *words.shingles(starts, lengths, shingle_size))


def find_line_groups(
    words: TokenizedTexts, min_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return start and end word indices of overlapping line *groups* within a text, each at least ``min_words`` long.

    Each shorter line starts one group and ends another, using as few lines as possible. A whole run of short
    lines is also a group, as is each part of it between blank lines, which covers hard-wrapped paragraphs.
    """
    bounds = words.line_bounds()
    line_starts, line_ends = bounds[:-1], bounds[1:]
    is_short = line_ends - line_starts < min_words
    line_starts = line_starts[is_short]
    line_ends = line_ends[is_short]
    starts = [
        line_starts,
        bounds.take(
            np.searchsorted(bounds, line_ends - min_words, side="right") - 1,
            mode="clip",
        ),
    ]
    ends = [
        bounds.take(np.searchsorted(bounds, line_starts + min_words), mode="clip"),
        line_ends,
    ]
    newline_offsets = np.flatnonzero(np.frombuffer(words.joined, np.uint8) == ord("\n"))
    for line_numbers in (
        np.flatnonzero(is_short),
        np.searchsorted(newline_offsets, words.starts[line_starts]),
    ):
        is_run_start = mark_run_starts(
            line_numbers - np.arange(len(line_numbers))
        ) | mark_run_starts(words.text_of(line_starts))
        starts.append(line_starts[is_run_start])
        ends.append(line_ends[np.roll(is_run_start, -1)])
    radix = len(words.codes) + 1
    starts, ends = np.divmod(
        np.unique(np.concatenate(starts) * radix + np.concatenate(ends)), radix
    )
    is_valid = (ends - starts >= min_words) & (
        words.text_of(starts) == words.text_of(ends - 1)
    )
    return starts[is_valid], ends[is_valid]


def compute_window_minimizers(
    words: TokenizedTexts, window_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and *minimizer* of every window of ``window_size`` words within a text.

    The minimizer is the smallest hash among the window's n-grams of half its size (winnowing, after Schleimer,
    Wilkerson and Aiken). Identical windows have the same minimizer, and overlapping windows usually share one.
    """
    starts = ranges(words.bounds[:-1], np.maximum(words.counts - window_size + 1, 0))
    ngram_size = (window_size + 1) // 2
    min_hashes = words.run_hashes(
        np.arange(max(len(words.codes) - ngram_size + 1, 0)), ngram_size
    )
    ngrams_covered = 1
    ngrams_per_window = window_size - ngram_size + 1
    while ngrams_covered < ngrams_per_window:
        step = min(ngrams_covered, ngrams_per_window - ngrams_covered)
        min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
        ngrams_covered += step
    return starts, min_hashes[starts]

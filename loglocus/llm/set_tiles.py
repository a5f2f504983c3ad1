"""Jaccard similarity join within one *tile*: a bounded collection of sets that a task holds in memory."""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from fractions import Fraction
from itertools import batched

import numpy as np
import pyarrow as pa

from loglocus.llm.arrays import (
    from_lists,
    is_in,
    lengths_to_parent_indices,
    ranges,
    find_run_slices,
    iter_sorted_groups,
)


@dataclass(frozen=True)
class TileJoin:
    """Links sets that share a key and have an exact Jaccard similarity of at least ``threshold``.

    If ``keys_are_prefix``, each set's keys are its first tokens in a global order. Two sets then share
    no token before their first common key, so positional filtering prunes many more pairs before verification.
    """

    threshold: Fraction
    keys_are_prefix: bool

    def edges(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield edges ``a``, ``b`` of a spanning forest of each tile's components. Input must be sorted by ``tile``."""
        return _map_tiles(batches, self._merges, ["a", "b"])

    def link_counts(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Yield each tile's partial count of ``links`` per ``id``. Input must be sorted by ``tile``."""
        return _map_tiles(batches, self._link_counts, ["id", "links"])

    def _merges(self, tile: pa.RecordBatch) -> np.ndarray:
        """Verify candidate pairs and merge matches with union-find, skipping pairs that are already connected."""
        components, component_idx = np.unique(
            tile["component"].to_numpy(), return_inverse=True
        )
        find_matches = self._verifier(tile)
        root = np.arange(len(components))
        for members, candidates in self._candidates(tile):
            for member in members:
                unconnected = candidates[
                    root[component_idx[candidates]] != root[component_idx[member]]
                ]
                if len(unconnected):
                    should_merge = np.zeros(len(root), bool)
                    should_merge[
                        root[component_idx[find_matches(member, unconnected)]]
                    ] = True
                    root[should_merge[root]] = root[component_idx[member]]
        return np.vstack([components, components[root]])[
            :, components != components[root]
        ]

    def _link_counts(self, tile: pa.RecordBatch) -> np.ndarray:
        """Count each matching pair once: in the bucket of its first common key, in the tile for its two blocks."""
        blocks, partner_blocks, copies = (
            tile[name].to_numpy() for name in ("block", "partner", "copies")
        )
        find_matches = self._verifier(tile)
        links = np.zeros(len(tile), np.int64)
        for members, candidates in self._candidates(
            tile, home_keys=from_lists(tile["home_keys"])[0]
        ):
            for member in members:
                candidates = candidates[candidates != member]
                matches = find_matches(
                    member, candidates[blocks[candidates] == partner_blocks[member]]
                )
                links[member] += copies[matches].sum()
                links[matches] += copies[member]
        return np.vstack([tile["id"].to_numpy(), links])[:, links > 0]

    def _verifier(
        self, tile: pa.RecordBatch
    ) -> Callable[[int, np.ndarray], np.ndarray]:
        sizes = tile["size"].to_numpy()
        bitsets = _build_bitsets(tile["tokens"])

        def find_matches(member: int, candidates: np.ndarray) -> np.ndarray:
            overlap = np.bitwise_count(bitsets[candidates] & bitsets[member]).sum(
                axis=1, dtype=np.int64
            )
            return candidates[
                self._suffices(overlap, sizes[candidates] + sizes[member])
            ]

        return find_matches

    def _candidates(
        self, tile: pa.RecordBatch, home_keys: np.ndarray | None = None
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Filter group pairs, then yield each group's members with their candidates from the same or earlier groups."""
        _, first_rows, row_groups = np.unique(
            tile["group"].to_numpy(), return_index=True, return_inverse=True
        )
        keys, key_counts = from_lists(tile["keys"].take(first_rows))
        groups = lengths_to_parent_indices(key_counts)
        sizes = tile["size"].to_numpy()[first_rows]
        # Upper bound on a group's overlap with another group, given that this is their first common key.
        bounds = (
            from_lists(tile["tokens"])[1][first_rows][groups]
            - ranges(0, key_counts) * self.keys_are_prefix
        )
        key_order = np.argsort(keys, kind="stable")
        posting_starts = np.searchsorted(keys[key_order], keys)
        hit_counts = np.argsort(key_order) - posting_starts + 1
        is_local_key = None if home_keys is None else is_in(keys, home_keys)
        for group, key_slice in enumerate(find_run_slices(groups)):
            hits = key_order[ranges(posting_starts[key_slice], hit_counts[key_slice])]
            max_overlap = np.minimum(
                np.repeat(bounds[key_slice], hit_counts[key_slice]), bounds[hits]
            )
            is_candidate = np.zeros(len(first_rows), bool)
            is_candidate[
                groups[hits][
                    self._suffices(max_overlap, sizes[groups[hits]] + sizes[group])
                ]
            ] = True
            if is_local_key is not None:
                hit_groups, first_hits = np.unique(groups[hits], return_index=True)
                is_candidate[hit_groups] &= is_local_key[hits[first_hits]]
            yield np.flatnonzero(row_groups == group), np.flatnonzero(
                is_candidate[row_groups]
            )

    def _suffices(self, overlap: np.ndarray, summed_sizes: np.ndarray) -> np.ndarray:
        return (
            overlap * self.threshold.denominator
            >= (summed_sizes - overlap) * self.threshold.numerator
        )


def _map_tiles(
    batches: Iterator[pa.RecordBatch],
    process_tile: Callable[[pa.RecordBatch], np.ndarray],
    column_names: list[str],
) -> Iterator[pa.RecordBatch]:
    # Most tiles are tiny, so combine the results of many tiles into each output batch.
    for results in batched(
        map(process_tile, iter_sorted_groups(batches, "tile")), 1000
    ):
        yield pa.record_batch(list(np.hstack(results)), column_names)


def _build_bitsets(token_lists: pa.ListArray) -> np.ndarray:
    """Build one bitset per set, with a bit for each token that occurs in more than one set."""
    tokens, counts = from_lists(token_lists)
    _, codes, frequencies = np.unique(tokens, return_inverse=True, return_counts=True)
    is_shared = frequencies > 1
    token_mask = is_shared[codes]
    bit_indices = (np.cumsum(is_shared) - 1)[codes[token_mask]]
    bitsets = np.zeros((len(counts), is_shared.sum() // 64 + 1), np.uint64)
    word_indices = (
        lengths_to_parent_indices(counts)[token_mask] * bitsets.shape[1]
        + bit_indices // 64
    )
    np.add.at(
        bitsets.reshape(-1), word_indices, 1 << (bit_indices % 64).astype(np.uint64)
    )
    return bitsets

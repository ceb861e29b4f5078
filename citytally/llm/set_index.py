"""Exact Jaccard similarity join within one tile, using index-level and answer-level skipping.

Based on Wang, Qin, Lin, Zhang and Chang, "Leveraging Set Relations in Exact Set Similarity Join",
2017. All sets sort their shingles in the same global order. A prefix entry pairs a shingle with
`remaining`, the number of shingles from it to the end of the set. This is an upper bound on the
overlap with any set that shares no earlier shingle.
"""

from fractions import Fraction

import numpy as np
import pyarrow as pa

from citytally.llm.arrays import flat, lengths_to_offsets, ranges, run_start_mask


def required_overlap(
    size: int, other_sizes: np.ndarray, threshold: Fraction
) -> np.ndarray:
    """Return the minimum overlap that sets of these sizes need to meet the Jaccard threshold."""
    num, denom = threshold.as_integer_ratio()
    return -(-num * (size + other_sizes) // (num + denom))


class BlockIndex:
    """Inverted index of prefix shingles, split into blocks by set size and sorted by position.

    All sets in a block require the same overlap with a probe, so a block scan stops at the first
    entry that fails the position filter. Blocks that fail the size filter are skipped entirely.
    """

    def __init__(
        self,
        prefixes: pa.ListArray,
        sizes: np.ndarray,
        indexed: np.ndarray,
        threshold: Fraction,
    ):
        self._sizes = sizes
        self._threshold = threshold
        self._span = int(sizes.max()) + 1
        lengths = prefixes.value_lengths().to_numpy()
        shingles, self._remaining = (
            field.to_numpy() for field in prefixes.flatten().flatten()
        )
        self._offsets = lengths_to_offsets(lengths)
        self._lists = np.unique(shingles, return_inverse=True)[1] * self._span

        set_ids = np.repeat(np.arange(len(sizes)), lengths)
        block_keys = self._lists + sizes[set_ids]
        positions = sizes[set_ids] - self._remaining
        order = np.lexsort((positions, block_keys))
        order = order[indexed[set_ids[order]]]
        is_start = run_start_mask(block_keys[order])
        self._blocks = block_keys[order][is_start]
        self._block_starts = np.flatnonzero(is_start)
        self._entries = (np.cumsum(is_start) - 1) * self._span + positions[order]
        self._owners = set_ids[order]

    def scan(self, probe: int) -> np.ndarray:
        """Return the set id of each entry passing the filters; no similar indexed set is missed."""
        num, denom = self._threshold.as_integer_ratio()
        size = self._sizes[probe]
        prefix = slice(*self._offsets[probe : probe + 2])
        min_size = -(-num * size // denom)
        max_sizes = np.minimum(
            self._remaining[prefix] * (num + denom) // num - size, self._span - 1
        )
        blocks = ranges(
            self._blocks.searchsorted(self._lists[prefix] + min_size),
            self._blocks.searchsorted(self._lists[prefix] + max_sizes, "right"),
        )
        set_sizes = self._blocks[blocks] % self._span
        max_positions = set_sizes - required_overlap(size, set_sizes, self._threshold)
        stops = self._entries.searchsorted(blocks * self._span + max_positions, "right")
        return self._owners[ranges(self._block_starts[blocks], stops)]


class OverlapCounter:
    """Computes exact probe-candidate overlaps incrementally from a similar reference set.

    A candidate's overlap with the probe is its cached overlap with the reference, plus its overlap
    with `probe - reference`, minus its overlap with `reference - probe`. The probe becomes the new
    reference when their symmetric difference exceeds half the probe's size.
    """

    def __init__(self, sets: pa.ListArray):
        offsets, shingles = flat(sets)
        unique_shingles, shingle_ids = np.unique(shingles, return_inverse=True)
        self._sets = np.split(shingle_ids, offsets[1:-1])
        self._bits = np.zeros((len(unique_shingles), len(sets) // 8 + 1), np.uint8)
        for set_id, members in enumerate(self._sets):
            self._bits[members, set_id >> 3] |= 1 << (set_id & 7)
        self._guide = 0
        self._known = np.full(len(sets), -1)

    def _only_in(self, set_id: int, other_id: int) -> np.ndarray:
        members = self._sets[set_id]
        return members[self._bits[members, other_id >> 3] & (1 << (other_id & 7)) == 0]

    def count(self, shingle_ids: np.ndarray, set_ids: np.ndarray) -> np.ndarray:
        """Count how many of the given shingles each set contains."""
        masks = (1 << (set_ids & 7)).astype(np.uint8)
        return np.count_nonzero(
            self._bits[shingle_ids][:, set_ids >> 3] & masks, axis=0
        )

    def of(self, probe: int, candidates: np.ndarray) -> np.ndarray:
        """Return the number of shingles that the probe shares with each candidate."""
        added = self._only_in(probe, self._guide)
        removed = self._only_in(self._guide, probe)
        if 2 * (len(added) + len(removed)) > len(self._sets[probe]):
            self._guide, added, removed = probe, added[:0], removed[:0]
            self._known[:] = -1
        uncached = candidates[self._known[candidates] < 0]
        if len(uncached):
            self._known[uncached] = self.count(self._sets[self._guide], uncached)
        delta = self.count(added, candidates) - self.count(removed, candidates)
        return self._known[candidates] + delta


def find_tile_links(
    tile: pa.Table, threshold: Fraction
) -> tuple[np.ndarray, np.ndarray]:
    """Return the index pairs of `probes` rows and `indexed` rows that meet the Jaccard threshold.

    Each row has a `size`, a `prefix`, and `shingles`, which must include every shingle it may share
    with another row. A pair is returned only once, even if both rows are probed and indexed.
    """
    sizes, probes, indexed = (
        tile[name].to_numpy() for name in ("size", "probes", "indexed")
    )
    index = BlockIndex(tile["prefix"].combine_chunks(), sizes, indexed, threshold)
    overlaps = None
    adjacency = np.zeros((len(tile), len(tile)), bool)
    for probe in np.flatnonzero(probes).tolist():
        candidates = np.flatnonzero(np.bincount(index.scan(probe)))
        if indexed[probe]:
            candidates = candidates[candidates < probe]
        if len(candidates):
            overlaps = overlaps or OverlapCounter(tile["shingles"].combine_chunks())
            min_overlaps = required_overlap(sizes[probe], sizes[candidates], threshold)
            adjacency[probe, candidates] = (
                overlaps.of(probe, candidates) >= min_overlaps
            )
    return np.nonzero(adjacency)

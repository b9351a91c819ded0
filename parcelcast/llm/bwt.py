"""Burrows-Wheeler transforms (BWTs) of string collections, and BWT merging by interleave refinement.

A shard is a collection of strings, each terminated by a sentinel that sorts before every symbol and is distinct from
all other sentinels. Its BWT lists the symbol preceding each suffix, in sorted suffix order. The merge follows Holt and
McMillan (2014) and computes the longest common prefix (LCP) array in the same passes, as in Egidi and Manzini (2017).
"""

import numpy as np

from parcelcast.llm.arrays import sizes_to_offsets, run_start_mask, sizes_to_segment_ids

END_SYMBOL = 0
MAX_SYMBOLS = 1 << 17

_PREFIX_LENGTH = 4
_PREFIX_MASKS = np.array([0, 0xFF000000, 0xFFFF0000, 0xFFFFFF00, 0xFFFFFFFF])


def _stable_sort(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the stably sorted keys and their original indices. Keys must be non-negative."""
    index_bits = len(keys).bit_length()
    if int(keys.max()).bit_length() + index_bits > 63:
        order = np.argsort(keys, kind="stable")
        return keys[order], order
    packed = np.sort(keys << index_bits | np.arange(len(keys)))
    return packed >> index_bits, packed & ((1 << index_bits) - 1)


def transform(symbols: np.ndarray, shard_sizes: np.ndarray) -> np.ndarray:
    """Compute the BWTs of concatenated shards, in the same layout. Suffixes are sorted by prefix doubling."""
    num_symbols = len(symbols)
    positions = np.arange(num_symbols)
    ends = np.flatnonzero(symbols == END_SYMBOL)
    prefix_lengths = np.minimum(
        np.repeat(ends, np.diff(ends, prepend=-1)) - positions, _PREFIX_LENGTH
    )
    prefixes = (
        np.ndarray(num_symbols, ">u4", np.pad(symbols, (0, _PREFIX_LENGTH)), strides=1)
        & _PREFIX_MASKS[prefix_lengths]
    )
    keys, suffixes = _stable_sort(sizes_to_segment_ids(shard_sizes) << 32 | prefixes)
    is_group_start = run_start_mask(keys) | (prefix_lengths[suffixes] < _PREFIX_LENGTH)

    rank = np.empty(num_symbols, np.int64)
    depth = _PREFIX_LENGTH
    while True:
        rank[suffixes] = np.maximum.accumulate(positions * is_group_start)
        tied = np.flatnonzero(~(is_group_start & np.append(is_group_start[1:], True)))
        if not len(tied):
            break
        suffixes = suffixes[tied]
        positions = positions[tied]
        keys, order = _stable_sort(
            rank[suffixes] * num_symbols + rank[suffixes + depth]
        )
        suffixes = suffixes[order]
        is_group_start = run_start_mask(keys)
        depth = 2 * depth

    preceding = np.empty(num_symbols, np.uint8)
    preceding[rank] = np.roll(symbols, 1)
    return preceding


class BwtShards:
    """The concatenated BWTs of several shards. Each row represents one suffix of one shard.

    `places` is the suffix array: each row's start offset in `symbols`, which holds the sentinel-terminated strings.
    """

    def __init__(
        self, preceding: np.ndarray, shard_sizes: np.ndarray, string_sizes: np.ndarray
    ):
        self._preceding = preceding
        _, order = _stable_sort(sizes_to_segment_ids(shard_sizes) << 8 | preceding)
        # Last-to-first (LF) mapping: maps each row to the row of the suffix that is one symbol longer.
        self._longer = np.empty(len(preceding), np.intp)
        self._longer[order] = np.arange(len(preceding))
        self.places = self._walk_back(string_sizes)
        self.symbols = np.empty_like(preceding)
        self.symbols[self.places - 1] = preceding

    def _walk_back(self, string_sizes: np.ndarray) -> np.ndarray:
        """Recover the suffix array by following the LF mapping backward from all sentinels at once."""
        longest_first = np.argsort(-string_sizes, kind="stable")
        rows = self._longer[self._preceding == END_SYMBOL][longest_first]
        ends = sizes_to_offsets(string_sizes)[1:][longest_first] - 1
        active_counts = len(string_sizes) - np.cumsum(np.bincount(string_sizes))[:-1]
        visited = []
        for num_active in active_counts.tolist():
            visited.append(rows[:num_active])
            rows = self._longer[visited[-1]]
        steps = sizes_to_segment_ids(active_counts)
        suffix_array = np.empty(len(self._preceding), np.intp)
        suffix_array[np.concatenate(visited)] = (
            ends[np.arange(len(steps)) - sizes_to_offsets(active_counts)[steps]] - steps
        )
        return suffix_array

    def _step(self, stride: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Precompute the lookup arrays for a merge pass over one or two symbols.

        Returns each row's sort key, the LF mapping applied `stride` times, and a mask of the sorted keys that equal
        their predecessor and contain no sentinel.
        """
        keys, lf_mapping = self._preceding, self._longer
        if stride == 2:
            keys = keys[lf_mapping].astype(np.uint16) << 8 | keys
            lf_mapping = lf_mapping[lf_mapping]
        sorted_keys = np.sort(keys, kind="stable")
        within_string = (sorted_keys & 0xFF != END_SYMBOL) & (
            sorted_keys >> 8 * (stride - 1) != END_SYMBOL
        )
        return keys, lf_mapping, within_string & ~run_start_mask(sorted_keys)

    def merge(self, depth: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the merged suffix array, sorted by the first `depth` symbols, and its LCP array.

        Sorting needs no suffix comparisons. Each pass buckets the interleave by the two preceding symbols, extending
        the sorted prefix by two. Neighbours in a bucket stay in the same interval if they came from the same interval,
        so the pass that splits a suffix from its predecessor determines their LCP, up to a final one-symbol check.
        """
        num_rows = len(self._preceding)
        interleave = np.arange(num_rows)
        interval_ids = np.zeros(num_rows, np.int32)
        same_interval = np.zeros(num_rows, bool)
        lcp = np.zeros(num_rows, np.min_scalar_type(depth))
        for stride, num_passes in ((2, depth // 2), (1, depth % 2)):
            keys, lf_mapping, same_key = self._step(stride)
            for _ in range(num_passes):
                order = np.argsort(keys.take(interleave), kind="stable")
                interleave = lf_mapping.take(interleave.take(order))
                prev_interval_ids = interval_ids.take(order)
                np.equal(
                    prev_interval_ids[1:], prev_interval_ids[:-1], out=same_interval[1:]
                )
                same_interval &= same_key
                lcp += stride * same_interval.view(np.uint8)
                np.cumsum(~same_interval, dtype=np.int32, out=interval_ids)

        suffixes = self.places[interleave]
        next_symbols = self.symbols[suffixes[1:] + lcp[1:]]
        neighbor_symbols = self.symbols[suffixes[:-1] + lcp[1:]]
        lcp[1:] += (
            (next_symbols == neighbor_symbols)
            & (next_symbols != END_SYMBOL)
            & (lcp[1:] < depth)
        )
        return suffixes, lcp

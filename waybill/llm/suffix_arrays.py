"""Task-local routines for building suffix arrays and LCP arrays and for merging sorted runs."""

import numpy as np

from waybill.llm.arrays import run_start_mask, sliding_values

# Two ranks and a position are packed into one 64-bit sort key.
_SYMBOL_BITS = 21
MAX_SYMBOLS = 1 << _SYMBOL_BITS

_LANE = 64
_PROBE_BATCH_SIZE = 1 << 13


def build_suffix_array(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the positions in ``data`` in suffix order, ending each suffix at its text boundary.

    Uses prefix doubling from Larsson and Sadakane, "Faster Suffix Sorting" (2007). Suffixes with
    the same first ``depth`` symbols form a group, whose position in the array is their rank.
    Sorting a group by the ranks ``depth`` symbols ahead doubles the depth, and fully sorted groups
    are skipped from then on. This implementation refines all unsorted groups in a single sort.
    """
    num_texts = len(offsets) - 1
    if len(data) + num_texts > MAX_SYMBOLS:
        raise ValueError(f"A shard holds at most {MAX_SYMBOLS} bytes and texts")
    # End each text with a unique sentinel that sorts below all bytes, so comparisons stop there.
    symbols = np.insert(
        data.astype(np.int64) + num_texts, offsets[1:], np.arange(num_texts)
    )
    symbol_bits = (num_texts + 255).bit_length()
    depth = 2 * _SYMBOL_BITS // symbol_bits
    keys = symbols.copy()
    for shift in range(1, depth):
        keys <<= symbol_bits
        keys[:-shift] |= symbols[shift:]

    ranks = np.empty(len(symbols), np.int32)
    slots = suffixes = np.arange(len(symbols))
    while len(slots):
        keys = np.sort(keys << _SYMBOL_BITS | suffixes)
        suffixes = keys & (MAX_SYMBOLS - 1)
        is_group_start = run_start_mask(keys >> _SYMBOL_BITS)
        groups = np.maximum.accumulate(slots * is_group_start)
        ranks[suffixes] = groups
        unsorted = np.flatnonzero(
            ~(is_group_start & np.append(is_group_start[1:], True))
        )
        slots = slots[unsorted]
        suffixes = suffixes[unsorted]
        keys = groups[unsorted] << _SYMBOL_BITS | ranks[suffixes + depth]
        depth *= 2

    suffix_array = np.empty(len(data), np.int64)
    suffix_array[ranks[symbols >= num_texts] - num_texts] = np.arange(len(data))
    return suffix_array


def build_lcp_array(
    data: np.ndarray, offsets: np.ndarray, suffix_array: np.ndarray, max_length: int
) -> np.ndarray:
    """Return each suffix's common prefix length with its predecessor, up to ``max_length`` bytes.

    Based on Kasai et al., "Linear-Time Longest-Common-Prefix Computation in Suffix Arrays" (2001).
    In text order the LCP drops by at most one per position, so each comparison resumes where the
    previous one ended. The text is split into lanes that are processed in vectorized steps.
    """
    positions = np.arange(len(data))
    remaining = np.repeat(offsets[1:], np.diff(offsets)) - positions
    previous = np.empty_like(suffix_array)
    previous[suffix_array] = np.roll(suffix_array, 1)
    limits = np.minimum(np.minimum(remaining, remaining[previous]), max_length)
    limits[suffix_array[:1]] = 0

    chunks = sliding_values(data, "<u8")
    lengths = np.zeros(len(data), np.int64)
    for step in range(_LANE):
        active = positions[step::_LANE]
        matched = (
            np.maximum(lengths[active - 1] - 1, 0) if step else np.zeros_like(active)
        )
        while len(active):
            difference = chunks[active + matched] ^ chunks[previous[active] + matched]
            equal_bytes = (
                np.bitwise_count(~difference & (difference - np.uint64(1))) >> 3
            )
            lengths[active] = matched = np.minimum(
                matched + equal_bytes, limits[active]
            )
            can_extend = (difference == 0) & (matched < limits[active])
            active = active[can_extend]
            matched = matched[can_extend]
    return lengths[suffix_array]


def find_cross_run_matches(
    data: np.ndarray,
    positions: np.ndarray,
    groups: np.ndarray,
    runs: np.ndarray,
    length: int,
) -> np.ndarray:
    """Flag positions whose ``length``-byte substring also occurs in another run of the same group.

    Entries must be sorted by group, run (numbered from 0 within each group) and suffix, with no
    duplicate strings in a run. Runs are merged pairwise until each group has one run, using binary
    search to locate each right-run entry in the left run. Returns a boolean mask over ``data``.
    """
    strings = sliding_values(data, f"S{length}")
    is_shared = np.zeros(len(data), bool)
    while (is_right_run := runs % 2 == 1).any():
        entries = np.arange(len(positions))
        probes = entries[is_right_run]
        is_group_start = run_start_mask(groups)
        low = np.maximum.accumulate(
            entries * (is_group_start | run_start_mask(runs // 2))
        )[probes]
        high = np.maximum.accumulate(entries * (is_group_start | run_start_mask(runs)))[
            probes
        ]
        insert_at, is_equal = _binary_search(strings, positions, probes, low, high)
        is_shared[positions[probes[is_equal]]] = is_shared[
            positions[insert_at[is_equal]]
        ] = True

        sort_keys = 2 * entries + 1
        sort_keys[probes] = 2 * insert_at
        keep_mask = np.isin(groups, groups[runs > 1])
        keep_mask[probes[is_equal]] = False
        order = entries[keep_mask][np.argsort(sort_keys[keep_mask], kind="stable")]
        positions = positions[order]
        groups = groups[order]
        runs = runs[order] // 2
    return is_shared


def _binary_search(
    strings: np.ndarray,
    positions: np.ndarray,
    probes: np.ndarray,
    low: np.ndarray,
    ends: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return each probe's leftmost insertion point in its range, and whether it matches exactly."""
    low = low.copy()
    high = ends.copy()
    is_equal = np.zeros(len(probes), bool)
    for start in range(0, len(probes), _PROBE_BATCH_SIZE):
        batch = active = np.arange(start, min(start + _PROBE_BATCH_SIZE, len(probes)))
        while len(active := active[low[active] < high[active]]):
            middle = (low[active] + high[active]) // 2
            is_less = strings[positions[middle]] < strings[positions[probes[active]]]
            low[active[is_less]] = middle[is_less] + 1
            high[active[~is_less]] = middle[~is_less]
        in_range = batch[low[batch] < ends[batch]]
        is_equal[in_range] = (
            strings[positions[low[in_range]]] == strings[positions[probes[in_range]]]
        )
    return low, is_equal

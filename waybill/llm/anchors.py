"""Anchors: short, content-defined substrings that identical text windows are guaranteed to share.

A *window* is ``length`` consecutive bytes of a text. Its *anchor* is a substring about a third as
long that starts at the minimizer, the 8-byte n-gram with the lowest hash, as in winnowing
(Schleimer, Wilkerson and Aiken, 2003). Adjacent windows usually share an anchor, and together they
form a *segment*. A window can be duplicated only if its anchor is, and only among the segments with
that anchor. Anchors are stored as hashes; collisions add work but do not affect results.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from waybill.llm.arrays import (
    GOLDEN_GAMMA,
    run_start_mask,
    flatten_bytes,
    sliding_values,
    mix64,
    split_batches,
)

MIN_LENGTH = 8
SEGMENT_SCHEMA = (
    "key_id long, key_hash long, start int, windows int, anchor long, weight int"
)

_CHUNK_BYTES = 1 << 16
_JOINED_WINDOWS = 256


def find_segments(
    batches: Iterator[pa.RecordBatch], length: int
) -> Iterator[pa.RecordBatch]:
    """Group the windows of each ``body`` into segments.

    Each segment has the ``start`` of its first window, its number of ``windows``, its ``anchor``,
    and a ``weight``: the anchor's occurrence count, which is greater than one in periodic text.
    """
    for batch in split_batches(batches, "body", 16 * _CHUNK_BYTES):
        data, offsets = flatten_bytes(batch["body"])
        if len(data) < length:
            continue
        anchor_bytes = max(length // 24, 1) * 8
        minimizers = _find_minimizer_positions(
            data, len(data) - length + 1, length - anchor_bytes + 1
        )

        # Split off the windows that cross a document boundary, then filter them out.
        ends = np.maximum(offsets[1:] - length + 1, offsets[:-1])
        is_start = run_start_mask(minimizers)
        boundaries = np.concatenate([offsets, ends])
        is_start[boundaries[boundaries < len(minimizers)]] = True
        starts = np.flatnonzero(is_start)
        window_counts = np.diff(starts, append=len(minimizers))
        rows = np.searchsorted(offsets, starts, "right") - 1
        in_bounds = starts < ends[rows]
        starts = starts[in_bounds]
        window_counts = window_counts[in_bounds]
        rows = rows[in_bounds]

        anchors = hash_substrings(data, minimizers[starts], anchor_bytes)
        starts -= offsets[rows]
        is_new_segment = (
            run_start_mask(rows)
            | run_start_mask(anchors)
            | run_start_mask(starts // _JOINED_WINDOWS)
        )
        segment_indices = np.flatnonzero(is_new_segment)
        yield pa.record_batch(
            {
                "key_id": batch["key_id"].take(rows[segment_indices]),
                "key_hash": batch["key_hash"].take(rows[segment_indices]),
                "start": starts[segment_indices].astype(np.int32),
                "windows": np.add.reduceat(window_counts, segment_indices).astype(
                    np.int32
                ),
                "anchor": anchors[segment_indices],
                "weight": np.diff(segment_indices, append=len(starts)).astype(np.int32),
            }
        )


def hash_substrings(data: np.ndarray, positions: np.ndarray, length: int) -> np.ndarray:
    """Hash the ``length`` bytes starting at each position. ``length`` must be at least 8."""
    ngrams = sliding_values(data, "<u8")
    hashes = np.zeros(len(positions), np.uint64)
    for offset in range(0, length, 8):
        hashes = mix64(hashes + ngrams[positions + min(offset, length - 8)])
    return hashes.view(np.int64)


def _find_minimizer_positions(
    data: np.ndarray, num_windows: int, num_candidates: int
) -> np.ndarray:
    """Return each window's leftmost minimum-hash position among its first ``num_candidates``."""
    ngrams = sliding_values(data, "<u8")
    minimizers = np.empty(num_windows, np.uint32)
    for start in range(0, num_windows, _CHUNK_BYTES):
        stop = min(start + _CHUNK_BYTES, num_windows)
        positions = np.arange(start, stop + num_candidates - 1, dtype=np.uint64)
        minima = (
            ngrams[start : stop + num_candidates - 1] * GOLDEN_GAMMA >> 32 << 32
            | positions
        )
        width = 1
        while width < num_candidates:
            step = min(width, num_candidates - width)
            minima = np.minimum(minima[:-step], minima[step:])
            width += step
        minimizers[start:stop] = minima
    return minimizers

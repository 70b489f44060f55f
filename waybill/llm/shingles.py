"""Word shingle sets and their prefixes under several global orderings, for prefix filtering.

Shingles are stored as 64-bit hashes. For two 10,000-word documents, a hash collision occurs about
once in 10^11 comparisons.
"""

import hashlib
import math
from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from waybill.llm.arrays import (
    GOLDEN_GAMMA,
    lengths_to_offsets,
    run_start_mask,
    flatten_bytes,
    list_column,
    sliding_values,
    concat_ranges,
    mix64,
    split_batches,
)

SLICE_BYTES = 1 << 19

# Shingles are counted in a fixed-size hash table of 2^22 cells (16 MB), aggregated band by band.
CELL_BITS = 22
_BANDS = 256
_BAND_CELLS = (1 << CELL_BITS) // _BANDS


def shingle_hashes(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return the shingle hashes of each text, in text order.

    A text with fewer than ``width`` words has one shingle, or none if it has no words.
    """
    word_hashes, word_counts = _hash_words(texts)
    text_offsets = lengths_to_offsets(word_counts + width - 1)
    padded = np.zeros(text_offsets[-1], np.uint64)
    padded[concat_ranges(text_offsets[:-1], word_counts)] = word_hashes

    shingle_counts = np.maximum(word_counts - width + 1, word_counts > 0)
    starts = concat_ranges(text_offsets[:-1], shingle_counts)
    hashes = padded[starts]
    for offset in range(1, width):
        hashes = hashes * GOLDEN_GAMMA + padded[starts + offset]
    return np.split(mix64(hashes), np.cumsum(shingle_counts)[:-1])


def shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return the sorted, distinct shingle hashes of each text."""
    return [
        hashes[run_start_mask(hashes)]
        for hashes in map(np.sort, shingle_hashes(texts, width))
    ]


def _hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Lowercase A-Z, split on ASCII whitespace, and return word hashes and per-text word counts."""
    data, offsets = flatten_bytes(texts)
    data = np.insert(data, offsets, ord(" "))
    data |= (data - np.uint8(ord("A")) < 26).view(np.uint8) << 5
    is_space = (data == ord(" ")) | (data - np.uint8(ord("\t")) < 5)
    boundaries = np.flatnonzero(is_space[1:] != is_space[:-1]) + 1
    starts, stops = boundaries[::2], boundaries[1::2]
    counts = np.diff(np.searchsorted(starts, offsets + np.arange(len(offsets))))

    # Hash each word by summing its 8-byte chunks, each mixed with its distance from the word's end.
    chunk_counts = (stops - starts + 7) // 8
    chunk_starts = np.repeat(starts, chunk_counts) + 8 * concat_ranges(0, chunk_counts)
    remaining = (np.repeat(stops, chunk_counts) - chunk_starts).astype(np.uint64)
    values = sliding_values(data, "<u8")[chunk_starts] << (
        64 - 8 * np.minimum(remaining, 8)
    )
    return (
        np.add.reduceat(
            mix64(values + remaining * GOLDEN_GAMMA),
            lengths_to_offsets(chunk_counts)[:-1],
        ),
        counts,
    )


def shingle_frequencies(documents: DataFrame, width: int) -> np.ndarray:
    """Count shingles per hash table cell across all texts in the ``body`` column."""

    def count_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cells = np.zeros(1 << CELL_BITS, np.uint32)
        for batch in split_batches(batches, "body", SLICE_BYTES):
            hashes = np.concatenate(shingle_hashes(batch["body"], width))
            np.add.at(cells, _cell_index(hashes), np.uint32(1))
        yield _pack_bands(dict(enumerate(cells.reshape(_BANDS, -1))))

    schema = "band int, cells binary"
    partial_counts = documents.select("body").mapInArrow(count_shingles, schema)
    frequencies = np.zeros((_BANDS, _BAND_CELLS), np.uint32)
    for band, cells in (
        partial_counts.repartition("band").mapInArrow(_sum_bands, schema).collect()
    ):
        frequencies[band] = _unpack_cells(cells)
    return frequencies.ravel()


def _sum_bands(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    sums = {}
    for batch in batches:
        for band, cells in zip(batch["band"].to_pylist(), batch["cells"]):
            sums[band] = sums.get(band, 0) + _unpack_cells(cells.as_py()).astype(
                np.uint64
            )
    max_count = np.iinfo(np.uint32).max
    yield _pack_bands(
        {band: np.minimum(sums[band], max_count).astype(np.uint32) for band in sums}
    )


def _pack_bands(bands: dict[int, np.ndarray]) -> pa.RecordBatch:
    nonempty = [band for band, cells in bands.items() if cells.any()]
    packed = [pa.compress(bands[band], "zstd", asbytes=True) for band in nonempty]
    return pa.record_batch(
        {"band": pa.array(nonempty, "int32"), "cells": pa.array(packed, "binary")}
    )


def _unpack_cells(cells: bytes) -> np.ndarray:
    return np.frombuffer(pa.decompress(cells, 4 * _BAND_CELLS, "zstd"), np.uint32)


def _cell_index(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> (64 - CELL_BITS)).view(np.int64)


def build_set_profiles(
    sets: list[np.ndarray],
    frequencies: np.ndarray,
    threshold: Fraction,
    num_permutations: int,
) -> dict[str, pa.Array]:
    """Compute each set's ``size``, ``digest``, ``rarest`` shingles and permuted ``prefixes``.

    Two sets that meet the similarity threshold share a shingle among the first
    ``size - ceil(threshold * size) + 1`` of each, under any global ordering. ``rarest`` is the
    prefix in frequency order. ``prefixes`` come from independent permutations of the hashes and
    are truncated to 32 bits per shingle, which can cause false positives but no false negatives.
    """
    multipliers = (
        mix64(np.arange(1, num_permutations + 1, dtype=np.uint64) * GOLDEN_GAMMA)[
            :, None
        ]
        | 1
    )
    rarest, prefixes = [], []
    for shingles in sets:
        prefix_length = len(shingles) - math.ceil(threshold * len(shingles)) + 1
        by_frequency = np.argsort(frequencies[_cell_index(shingles)], kind="stable")
        rarest.append(shingles[by_frequency[:prefix_length]].view(np.int64))
        prefixes.extend(
            np.sort(shingles * multipliers)[:, :prefix_length].astype(np.int32)
        )
    set_offsets = pa.array(np.arange(len(sets) + 1) * num_permutations, pa.int32())
    return {
        "size": pa.array(map(len, sets), pa.int64()),
        "digest": pa.array(
            hashlib.blake2b(shingles, digest_size=16).digest() for shingles in sets
        ),
        "rarest": list_column(rarest),
        "prefixes": pa.ListArray.from_arrays(set_offsets, list_column(prefixes)),
    }

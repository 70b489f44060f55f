"""Remove long duplicate substrings from a corpus using sharded suffix arrays.

Solves the problem from Lee et al., "Deduplicating Training Data Makes Language Models Better"
(2022), without a corpus-wide suffix array or an all-pairs comparison of shards:

1. Count anchors across the corpus. Text with only unique anchors cannot be a duplicate and is
   skipped. The rest is split into pieces, and similar pieces are shuffled to the same shard.
2. Each shard builds suffix and longest common prefix (LCP) arrays to find its local duplicates.
3. For each anchor that also occurs in other shards, a shard sends its distinct windows, as runs in
   suffix order, to that anchor's partition, where the runs are merged using binary search.

Anchors only filter and partition the text; every removal is based on an exact byte comparison. To
handle skew, the pieces of a frequent anchor are salted and its windows are partitioned by content.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    ceil,
    col,
    collect_set,
    pmod,
    sort_array,
    spark_partition_id,
    struct,
    transform,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from waybill.llm.anchors import (
    MIN_LENGTH,
    SEGMENT_SCHEMA,
    find_segments,
    hash_substrings,
)
from waybill.llm.arrays import (
    binary_column,
    lengths_to_offsets,
    run_start_mask,
    flatten_bytes,
    concat_ranges,
    split_batches,
)
from waybill.llm.rows import (
    DOC_KEY,
    body_col,
    doc_key,
    doc_id_col,
    text_col,
    limit_arrow_batch_size,
)
from waybill.llm.suffix_arrays import (
    build_lcp_array,
    find_cross_run_matches,
    build_suffix_array,
)
from waybill.workspace import Scratch, materialize

MAX_LENGTH = 1 << 14

# Split pieces at anchors divisible by the first value and at offset multiples of the second.
_SEGMENTS_PER_PIECE = 16
_WINDOWS_PER_PIECE = 1 << 14
_PIECES_PER_SALT = 256
_SLICE_BYTES = 1 << 20

_SEGMENT_FIELDS = ["start", "windows", "anchor", "weight", "occurrences"]
_PIECE_SCHEMA = (
    "key_id long, key_hash long, body binary, "
    "segments array<struct<start int, windows int, anchor long, weight int, occurrences long>>"
)
_SPAN_SCHEMA = pa.schema(
    {"key_id": "int64", "key_hash": "int64", "start": "int32", "stop": "int32"}
)

# Shards emit two row types: spans (non-null stop) and sorted runs (non-null body).
_SEARCH_RESULT_SCHEMA = pa.schema(
    [
        *_SPAN_SCHEMA,
        ("route", "int64"),
        ("body", "binary"),
        ("order", pa.list_(pa.int16())),
    ]
)


def remove_repeats(
    docs: DataFrame,
    length: int = 200,
    id_column: str = "doc_id",
    text_column: str = "text",
    shard_bytes: int = 1 << 18,
    route_segments: int = 2048,
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes``, the removed ``spans`` and the ``kept`` bytes for each row.

    A byte is removed if it is part of a ``length``-byte substring of the UTF-8 text that also
    occurs at another position, in any document. All occurrences are removed, so duplicate rows of
    at least that length become empty. Spans are maximal ``[start, stop)`` byte ranges and may split
    a multi-byte character. Nothing is removed from null, empty or short texts; long texts are
    split across shards of ``shard_bytes``. An anchor's windows are merged in one group per
    ``route_segments`` occurrences of the anchor.
    """
    if not MIN_LENGTH <= length <= MAX_LENGTH:
        raise ValueError(f"The length must be between {MIN_LENGTH} and {MAX_LENGTH}")
    limit_arrow_batch_size(docs.sparkSession)
    key = doc_key(id_column, text_col(text_column))
    keyed_docs = docs.select(*key, doc_id_col(id_column), body_col(text_column))

    with Scratch(docs.sparkSession) as scratch:
        texts = keyed_docs.drop("doc_id")
        segments = scratch.store(
            texts.mapInArrow(partial(find_segments, length=length), SEGMENT_SCHEMA)
        )
        candidates = scratch.store(_find_candidate_segments(segments, scratch))
        pieces = texts.join(candidates, DOC_KEY).mapInArrow(
            partial(_build_pieces, length=length), _PIECE_SCHEMA
        )
        search = partial(_search_shards, length, shard_bytes, route_segments)
        shards = _partition_by_anchor(pieces)
        results = scratch.store(
            shards.mapInArrow(search, from_arrow_schema(_SEARCH_RESULT_SCHEMA))
        )

        local_spans = results.where(col("stop").isNotNull()).select(*_SPAN_SCHEMA.names)
        runs = _partition_by_route(results.where(col("stop").isNull()).drop("stop"))
        cross_shard_spans = runs.mapInArrow(
            partial(_merge_runs, length=length), from_arrow_schema(_SPAN_SCHEMA)
        )
        sorted_spans = sort_array(collect_set(struct("start", "stop"))).alias("found")
        spans = materialize(
            local_spans.union(cross_shard_spans).groupBy(*DOC_KEY).agg(sorted_spans)
        )

    schema = "doc_id long, n_bytes long, spans array<struct<start int, stop int>>, kept binary"
    return keyed_docs.join(spans, DOC_KEY, "left").mapInArrow(_remove_spans, schema)


def _find_candidate_segments(segments: DataFrame, scratch: Scratch) -> DataFrame:
    """Collect each document's segments whose anchor has multiple ``occurrences`` in the corpus.

    The counts are materialized first so adaptive query execution can split skewed join partitions.
    """
    counts = segments.groupBy("anchor").agg(F.sum("weight").alias("occurrences"))
    return (
        segments.join(scratch.store(counts.where(col("occurrences") > 1)), "anchor")
        .groupBy(*DOC_KEY)
        .agg(sort_array(collect_set(struct(*_SEGMENT_FIELDS))).alias("segments"))
    )


def _build_pieces(
    batches: Iterator[pa.RecordBatch], length: int
) -> Iterator[pa.RecordBatch]:
    """Merge adjacent segments into pieces. Anchor-based boundaries split duplicates alike."""
    for batch in split_batches(batches, "body", _SLICE_BYTES):
        data, row_offsets = flatten_bytes(batch["body"])
        rows, (starts, window_counts, anchors, _, _) = _flatten_segments(batch)
        is_piece_start = run_start_mask(rows) | run_start_mask(
            starts // _WINDOWS_PER_PIECE
        )
        is_piece_start |= (anchors % _SEGMENTS_PER_PIECE == 0) | (
            starts != np.roll(starts + window_counts, 1)
        )
        piece_starts = np.flatnonzero(is_piece_start)
        sizes = np.add.reduceat(window_counts, piece_starts) + length - 1
        content = data[
            concat_ranges(row_offsets[rows[piece_starts]] + starts[piece_starts], sizes)
        ]
        offsets = pa.array(np.append(piece_starts, len(rows)), pa.int32())
        yield pa.record_batch(
            _take_doc_keys(batch, rows[piece_starts])
            | {
                "body": binary_column(content, lengths_to_offsets(sizes)),
                "segments": pa.ListArray.from_arrays(
                    offsets, batch["segments"].flatten()
                ),
            }
        )


def _partition_by_anchor(pieces: DataFrame) -> DataFrame:
    """Repartition pieces by their minimum anchor, salting the key to bound group size."""
    min_anchor = array_min(
        transform("segments", lambda s: array(s["anchor"], s["occurrences"]))
    )
    num_salts = ceil(col("least")[1] / _PIECES_PER_SALT)
    # Include the partition id to distinguish duplicate rows that also share an id.
    salt_hash = xxhash64("key_hash", col("segments")[0]["start"], spark_partition_id())
    return (
        pieces.withColumn("least", min_anchor)
        .withColumn("home", xxhash64(col("least")[0], pmod(salt_hash, num_salts)))
        .drop("least")
        .repartition("home")
        .sortWithinPartitions("home")
    )


def _search_shards(
    length: int,
    shard_bytes: int,
    route_segments: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for shard in split_batches(batches, "body", shard_bytes):
        data, row_offsets = flatten_bytes(shard["body"])
        suffix_array = build_suffix_array(data, row_offsets)
        matches_previous = (
            build_lcp_array(data, row_offsets, suffix_array, length) == length
        )
        is_repeat = np.zeros(len(data), bool)
        is_repeat[suffix_array] = matches_previous | np.append(
            matches_previous[1:], False
        )

        rows, (starts, *_) = _flatten_segments(shard)
        doc_offsets = starts[run_start_mask(rows)]
        yield _to_result_batch(
            _compute_repeat_spans(shard, row_offsets, doc_offsets, is_repeat, length)
        )
        yield _to_result_batch(
            _build_sorted_runs(
                shard,
                doc_offsets,
                suffix_array[~matches_previous],
                is_repeat,
                length,
                route_segments,
            )
        )


def _build_sorted_runs(
    shard: pa.RecordBatch,
    doc_offsets: np.ndarray,
    distinct_positions: np.ndarray,
    is_repeat: np.ndarray,
    length: int,
    route_segments: int,
) -> dict[str, pa.Array]:
    """Group distinct windows whose anchor occurs in other shards by segment and ``route``.

    Identical windows get the same route: their anchor plus a content-hash salt, whose range grows
    with the anchor's frequency. A run whose windows are all known duplicates is only needed for
    matching against other shards, so its document key is null.
    """
    data, row_offsets = flatten_bytes(shard["body"])
    rows, (starts, window_counts, anchors, weights, occurrences) = _flatten_segments(
        shard
    )
    _, anchor_indices = np.unique(anchors, return_inverse=True)
    is_cross_shard = np.bincount(anchor_indices, weights)[anchor_indices] < occurrences
    shifts = doc_offsets[rows] - row_offsets[rows]

    segment_at = np.full(len(data), -1, np.int32)
    cross_shard_positions = concat_ranges(
        (starts - shifts)[is_cross_shard], window_counts[is_cross_shard]
    )
    segment_at[cross_shard_positions] = np.repeat(
        np.flatnonzero(is_cross_shard), window_counts[is_cross_shard]
    )
    positions = distinct_positions[segment_at[distinct_positions] >= 0]

    routes = anchors[segment_at[positions]]
    num_salts = -(-occurrences // route_segments)[segment_at[positions]]
    is_salted = num_salts > 1
    routes[is_salted] += (
        hash_substrings(data, positions[is_salted], length) % num_salts[is_salted]
    )

    run_order = np.lexsort((routes, segment_at[positions]))
    positions = positions[run_order]
    routes = routes[run_order]
    run_starts = np.flatnonzero(
        run_start_mask(segment_at[positions]) | run_start_mask(routes)
    )
    min_positions = np.minimum.reduceat(positions, run_starts)
    offsets = np.append(run_starts, len(positions))
    sizes = np.maximum.reduceat(positions, run_starts) - min_positions + length
    suffix_order = (positions - np.repeat(min_positions, np.diff(offsets))).astype(
        np.int16
    )
    all_repeated = np.logical_and.reduceat(is_repeat[positions], run_starts)
    run_segments = segment_at[min_positions]
    return _take_doc_keys(shard, pa.array(rows[run_segments], mask=all_repeated)) | {
        "start": pa.array(
            min_positions + shifts[run_segments], pa.int32(), mask=all_repeated
        ),
        "route": routes[run_starts],
        "body": binary_column(
            data[concat_ranges(min_positions, sizes)], lengths_to_offsets(sizes)
        ),
        "order": pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), suffix_order),
    }


def _partition_by_route(runs: DataFrame) -> DataFrame:
    """Deduplicate runs with a null document key, then repartition and sort all runs by route."""
    all_repeated = col("start").isNull()
    deduplicated = runs.where(~all_repeated).union(runs.where(all_repeated).distinct())
    return deduplicated.repartition("route").sortWithinPartitions("route")


def _merge_runs(
    batches: Iterator[pa.RecordBatch], length: int
) -> Iterator[pa.RecordBatch]:
    for runs in _align_batches_to_routes(split_batches(batches, "body", _SLICE_BYTES)):
        data, row_offsets = flatten_bytes(runs["body"])
        run_indices = np.arange(runs.num_rows)
        route_starts = np.maximum.accumulate(
            run_indices * run_start_mask(runs["route"].to_numpy())
        )
        rows = np.repeat(run_indices, runs["order"].value_lengths().to_numpy())
        positions = row_offsets[rows] + runs["order"].flatten().to_numpy()
        is_repeat = find_cross_run_matches(
            data, positions, route_starts[rows], rows - route_starts[rows], length
        )
        spans = _compute_repeat_spans(
            runs, row_offsets, runs["start"].fill_null(0).to_numpy(), is_repeat, length
        )
        yield pa.record_batch(spans, schema=_SPAN_SCHEMA).drop_null()


def _align_batches_to_routes(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Rebatch sorted input so that no route is split across batches."""
    pending = []
    for batch in batches:
        last_route_start = np.flatnonzero(run_start_mask(batch["route"].to_numpy()))[-1]
        if last_route_start:
            yield pa.concat_batches([*pending, batch.slice(0, last_route_start)])
            pending = []
        pending.append(batch.slice(last_route_start))
    if pending:
        yield pa.concat_batches(pending)


def _compute_repeat_spans(
    batch: pa.RecordBatch,
    row_offsets: np.ndarray,
    doc_offsets: np.ndarray,
    is_repeat: np.ndarray,
    length: int,
) -> dict[str, pa.Array]:
    """Convert consecutive duplicate windows to byte spans in the original documents."""
    edges = np.flatnonzero(np.diff(is_repeat, prepend=False, append=False))
    rows = np.searchsorted(row_offsets, edges[::2], "right") - 1
    shift = doc_offsets[rows] - row_offsets[rows]
    return _take_doc_keys(batch, rows) | {
        "start": (edges[::2] + shift).astype(np.int32),
        "stop": (edges[1::2] + shift + length - 1).astype(np.int32),
    }


def _remove_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge each document's sorted spans where adjacent or overlapping, and remove their bytes."""
    for batch in split_batches(batches, "body", _SLICE_BYTES):
        data, row_offsets = flatten_bytes(batch["body"])
        raw_spans = batch["found"]
        rows = np.repeat(
            np.arange(len(raw_spans)), raw_spans.value_lengths().fill_null(0).to_numpy()
        )
        starts, stops = (
            row_offsets[rows] + field.to_numpy()
            for field in raw_spans.flatten().flatten()
        )
        running_max_stop = np.maximum.accumulate(stops)
        group_starts = np.flatnonzero(
            run_start_mask(rows) | (starts > np.roll(running_max_stop, 1))
        )
        rows, starts, stops = (
            rows[group_starts],
            starts[group_starts],
            np.maximum.reduceat(stops, group_starts),
        )

        span_offsets = np.searchsorted(rows, np.arange(len(row_offsets)))
        fields = [
            (edge - row_offsets[rows]).astype(np.int32) for edge in (starts, stops)
        ]
        spans = pa.StructArray.from_arrays(fields, ["start", "stop"])
        retained_bytes = np.delete(data, concat_ranges(starts, stops - starts))
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_bytes": np.diff(row_offsets),
                "spans": pa.ListArray.from_arrays(
                    pa.array(span_offsets, pa.int32()), spans
                ),
                "kept": binary_column(
                    retained_bytes,
                    row_offsets - lengths_to_offsets(stops - starts)[span_offsets],
                ),
            }
        )


def _flatten_segments(batch: pa.RecordBatch) -> tuple[np.ndarray, list[np.ndarray]]:
    """Return each segment's row index in the batch and one array per segment field."""
    segment_lists = batch["segments"]
    rows = np.repeat(
        np.arange(len(segment_lists)), segment_lists.value_lengths().to_numpy()
    )
    return rows, [field.to_numpy() for field in segment_lists.flatten().flatten()]


def _take_doc_keys(
    batch: pa.RecordBatch, rows: np.ndarray | pa.Array
) -> dict[str, pa.Array]:
    return {name: batch[name].take(rows) for name in DOC_KEY}


def _to_result_batch(columns: dict[str, pa.Array]) -> pa.RecordBatch:
    null_columns = {
        field.name: pa.nulls(len(columns["start"]), field.type)
        for field in _SEARCH_RESULT_SCHEMA
    }
    return pa.record_batch(null_columns | columns, schema=_SEARCH_RESULT_SCHEMA)

"""Decode the binary framing of a shipment message.

The framing is Avro's binary encoding behind a five-byte header: a zero and a schema id. Tracking
id, note and carrier are strings, the items an array of strings, destination and status strings
again. A string is its length in bytes followed by UTF-8. An array is a series of blocks, each a
count followed by that many values, closed by a count of zero; a negative count is followed by the
block's size. Lengths and counts are zig-zag integers of seven bits per byte.

Unlike ``from_avro`` this needs no extra package and keeps the leading fields of a torn message.
Each position depends on the bytes before it, which column expressions can only follow in a slow
interpreted fold. So NumPy finds where the fields lie, for all messages of an Arrow batch side by
side, and column expressions cut them out.
"""

import sys

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, substring, transform
from pyspark.sql.pandas.types import from_arrow_type

from waybill.functions.text import decode_utf8

FRAMED_FIELDS = (
    "tracking_id",
    "event_message",
    "carrier",
    "items",
    "destination_code",
    "shipment_status",
)

_HEADER_BYTES = 5
_IS_CONTENT = ~np.isin(np.arange(256), list(b" \t\n\r\v\f"))
_SPAN_TYPE = pa.struct({"start": pa.int32(), "size": pa.int32()})
_LAYOUT_TYPE = pa.struct(
    {
        "schema_id": pa.int64(),
        **{
            name: pa.list_(_SPAN_TYPE) if name == "items" else _SPAN_TYPE
            for name in FRAMED_FIELDS
        },
        "complete": pa.bool_(),
    }
)

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def parse_frame_layout(payload: Column) -> Column:
    """Return a struct of the schema id, each field's byte span, and whether only padding follows.

    The first truncated or invalid field and all fields after it are null.
    """
    return arrow_udf(_parse_layouts, from_arrow_type(_LAYOUT_TYPE))(payload)


def extract_frame_field(payload: Column, layout: Column, name: str) -> Column:
    """Extract one of the ``FRAMED_FIELDS`` as a string, or as an array of strings for ``items``."""

    def decode_span(span: Column) -> Column:
        return decode_utf8(substring(payload, span["start"], span["size"]))

    return (
        transform(layout[name], decode_span)
        if name == "items"
        else decode_span(layout[name])
    )


def _parse_layouts(payloads: pa.Array) -> pa.Array:
    cursors = _Cursors(payloads)
    all_rows = np.arange(len(payloads))
    columns = [cursors.schema_ids()]
    for name in FRAMED_FIELDS:
        if name == "items":
            columns.append(cursors.arrays())
        else:
            spans = cursors.strings(all_rows)
            columns.append(_build_span_array(*spans, mask=pa.array(~cursors.is_sound)))
    return pa.StructArray.from_arrays(
        [*columns, cursors.at_padding()], fields=list(_LAYOUT_TYPE)
    )


def _build_span_array(
    starts: np.ndarray, sizes: np.ndarray, mask: pa.Array | None = None
) -> pa.Array:
    columns = [starts.astype(np.int32), sizes.astype(np.int32)]
    return pa.StructArray.from_arrays(columns, fields=list(_SPAN_TYPE), mask=mask)


class _Cursors:
    """Track a read position per message. A failed read marks the message as invalid."""

    def __init__(self, payloads: pa.Array):
        payloads = payloads.fill_null(b"").cast(pa.large_binary())
        _, offsets, data = payloads.buffers()
        bounds = np.frombuffer(
            offsets, np.int64, len(payloads) + 1, 8 * payloads.offset
        )
        self._data = np.append(
            np.frombuffer(data or b"", np.uint8), np.zeros(8, np.uint8)
        )
        self._starts = bounds[:-1]
        self._ends = bounds[1:]
        self._places = bounds[:-1].copy()
        self.is_sound = np.ones(len(payloads), bool)

    def schema_ids(self) -> pa.Array:
        """Read the schema id from each message header."""
        header_starts = self._advance(np.arange(len(self._places)), _HEADER_BYTES)
        ids = self._data[header_starts[:, None] + np.arange(1, _HEADER_BYTES)].view(
            ">u4"
        )
        return pa.array(ids.ravel().astype(np.int64), mask=~self.is_sound)

    def strings(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Advance past one string in each given row and return its 1-based start and byte size."""
        sizes = self._integers(rows)
        return self._advance(rows, sizes) - self._starts[rows] + 1, sizes

    def arrays(self) -> pa.Array:
        """Read the spans of one string array per message, one element per message at a time."""
        rows = np.arange(len(self._places))
        block_remaining = np.zeros_like(rows)
        span_chunks = [np.zeros((3, 0), np.int64)]
        while len(rows):
            new_block_rows = rows[block_remaining[rows] == 0]
            counts = self._integers(new_block_rows)
            self._integers(new_block_rows[counts < 0])
            block_remaining[new_block_rows] = np.abs(counts)
            rows = rows[self.is_sound[rows] & (block_remaining[rows] > 0)]
            span_chunks.append([rows, *self.strings(rows)])
            block_remaining[rows] -= 1

        items = np.hstack(span_chunks)
        items = items[:, self.is_sound[items[0]]]
        parent_rows, starts, sizes = items[:, np.argsort(items[0], kind="stable")]
        offsets = np.searchsorted(
            parent_rows, np.arange(len(block_remaining) + 1)
        ).astype(np.int32)
        is_invalid = pa.array(~self.is_sound)
        return pa.ListArray.from_arrays(
            offsets, _build_span_array(starts, sizes), mask=is_invalid
        )

    def at_padding(self) -> pa.Array:
        """Return whether each message is valid and has only whitespace remaining."""
        tail_bounds = np.column_stack([self._places, self._ends]).ravel()
        has_more = np.logical_or.reduceat(_IS_CONTENT[self._data], tail_bounds)[::2]
        return pa.array(self.is_sound & ((self._places == self._ends) | ~has_more))

    def _integers(self, rows: np.ndarray) -> np.ndarray:
        bits = np.zeros(len(rows), np.int64)
        pending = np.arange(len(rows))
        for shift in range(0, 63, 7):
            byte = self._data[self._advance(rows[pending], 1)].astype(np.int64)
            bits[pending] |= (byte & 0x7F) << shift
            pending = pending[byte >= 0x80]
            if not len(pending):
                break
        self.is_sound[rows[pending]] = False
        return (bits >> 1) ^ -(bits & 1)

    def _advance(self, rows: np.ndarray, sizes: np.ndarray | int) -> np.ndarray:
        """Advance each cursor that has enough bytes left and return the previous positions."""
        positions = self._places[rows]
        self.is_sound[rows] &= (sizes >= 0) & (sizes <= self._ends[rows] - positions)
        self._places[rows] += sizes * self.is_sound[rows]
        return positions

"""Pack documents into training sequences of several context sizes.

Based on Yao et al., "Hierarchical Balance Packing" (2025). Each document is assigned to the
smallest tier it fits in. Tiers are packed best-fit, longest first, and remaining space is filled
from the shorter tiers. Sequences with the same tier and similar attention cost are then batched
into training steps to balance the load across the ranks of a data-parallel job.

Each task processes its rows in pools of a few megabytes and carries leftover pieces into the next
pool. No shuffle is required, and only the last sequence of a task needs padding.
"""

from bisect import bisect_left, bisect_right, insort
from collections import deque
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import spark_partition_id
from pyspark.sql.pandas.types import from_arrow_schema

from waybill.llm.arrays import split_batches
from waybill.llm.rows import body_col, doc_id_col, limit_arrow_batch_size
from waybill.llm.tokens import TOKEN_DTYPE, WordCachingEncoder

POOL_BYTES = 6 << 20

PIECE_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "start": pa.int64(),
        "length": pa.int64(),
        "doc_tokens": pa.int64(),
        "sequence_id": pa.int64(),
        "offset": pa.int64(),
        "context_size": pa.int32(),
        "step_id": pa.int64(),
        "rank": pa.int32(),
        "token_ids": pa.binary(),
    }
)


@dataclass(frozen=True, slots=True)
class Piece:
    """A contiguous slice of a document's token ids, beginning at offset ``start``."""

    doc_id: int | None
    doc_tokens: int
    start: int
    ids: np.ndarray

    def __len__(self) -> int:
        return len(self.ids)

    def part(self, start: int, stop: int | None = None) -> "Piece":
        """Return the ``[start:stop]`` slice of this piece."""
        return Piece(
            self.doc_id, self.doc_tokens, self.start + start, self.ids[start:stop]
        )


ContextWindow = list[Piece]


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    eos_token_id: int,
    tiers: Sequence[int] = (128, 512, 2048),
    ranks: int = 8,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Tokenize and pack documents, returning one ``PIECE_SCHEMA`` row per document piece.

    ``eos_token_id`` is appended to every document, so a null or empty text yields only that token.
    Each token belongs to exactly one piece, stored in ``token_ids`` as a little-endian 32-bit
    integer. A text longer than the longest tier fills whole sequences first. Duplicate rows are
    packed separately.

    The pieces of a sequence are contiguous from ``offset`` 0 and fill its ``context_size``, except
    in a task's last sequence, which belongs to the longest tier. In each step, each of the
    ``ranks`` gets as many tokens as the longest tier holds; a task's last step for a tier may have
    fewer. ``tokenizer_path`` is a ``tokenizers`` JSON file on the submitting machine.
    """
    tiers = sorted(tiers, reverse=True)
    if tiers[-1] < 1 or any(tiers[0] % size for size in tiers):
        raise ValueError("Every tier must divide the longest")
    limit_arrow_batch_size(docs.sparkSession)
    with open(tokenizer_path, encoding="utf-8") as file:
        tokenizer_bc = docs.sparkSession.sparkContext.broadcast(
            {"definition": file.read()}
        )

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Workers retain their copy of a broadcast, so the word cache is reused across tasks.
        if "encoder" not in tokenizer_bc.value:
            tokenizer_bc.value["encoder"] = WordCachingEncoder(
                tokenizer_bc.value["definition"]
            )
        batcher, leftover = None, []
        for pool in split_batches(batches, "body", POOL_BYTES):
            batcher = batcher or _StepBatcher(pool["task"][0].as_py(), tiers, ranks)
            encoded = tokenizer_bc.value["encoder"].encode(pool["body"])
            pieces = [
                Piece(
                    doc_id,
                    len(ids) + 1,
                    0,
                    np.append(ids, TOKEN_DTYPE.type(eos_token_id)),
                )
                for doc_id, ids in zip(pool["doc_id"].to_pylist(), encoded)
            ]
            full_windows, leftover = fill_tiers(leftover + pieces, tiers)
            yield from batcher.add(full_windows)
        if batcher:
            yield from batcher.add(
                {tiers[0]: [leftover] if leftover else []}, is_last=True
            )

    partition_id = spark_partition_id().alias("task")
    input_df = docs.select(doc_id_col(id_column), body_col(text_column), partition_id)
    return input_df.mapInArrow(pack_partition, from_arrow_schema(PIECE_SCHEMA))


def fill_tiers(
    pieces: list[Piece], tiers: list[int]
) -> tuple[dict[int, list[ContextWindow]], ContextWindow]:
    """Pack tiers longest first, returning the full windows per tier and any leftover pieces."""
    full_windows = {}
    for size, next_size in zip(tiers, [*tiers[1:], 0]):
        parts = [
            piece.part(i, i + size)
            for piece in pieces
            for i in range(0, len(piece), size)
        ]
        windows = _pack_best_fit(
            [part for part in parts if len(part) > next_size], size
        )
        pieces = sorted((part for part in parts if len(part) <= next_size), key=len)
        full_windows[size] = []
        while windows:
            free_space, window = windows.popleft()
            while free_space and (pieces or windows):
                # Once the shorter tiers are exhausted, unpack the emptiest window for its pieces.
                pieces = pieces or sorted(windows.pop()[1], key=len)
                window.append(_pop_fitting_piece(pieces, free_space))
                free_space -= len(window[-1])
            if free_space:
                return full_windows, window
            full_windows[size].append(window)
    return full_windows, pieces


def _pack_best_fit(pieces: list[Piece], size: int) -> deque[tuple[int, ContextWindow]]:
    """Pack using best-fit decreasing and return ``(free_space, window)`` pairs, fullest first."""
    windows: list[tuple[int, ContextWindow]] = []
    for piece in sorted(pieces, key=len, reverse=True):
        index = bisect_left(windows, len(piece), key=lambda entry: entry[0])
        free_space, window = windows.pop(index) if index < len(windows) else (size, [])
        window.append(piece)
        insort(windows, (free_space - len(piece), window), key=lambda entry: entry[0])
    return deque(windows)


def _pop_fitting_piece(pieces: list[Piece], free_space: int) -> Piece:
    """Pop the longest piece that fits from the sorted list, splitting the shortest if none does."""
    piece = pieces.pop(max(bisect_right(pieces, free_space, key=len) - 1, 0))
    if len(piece) > free_space:
        insort(pieces, piece.part(free_space), key=len)
    return piece.part(0, free_space)


class _StepBatcher:
    """Batches one task's windows into training steps and assigns sequence and step ids."""

    def __init__(self, partition_id: int, tiers: list[int], ranks: int):
        self._ranks = ranks
        self._step_tokens = ranks * tiers[0]
        self._waiting: dict[int, list[ContextWindow]] = {size: [] for size in tiers}
        self._sequence_ids = count(partition_id << 32)
        self._step_ids = count(partition_id << 32)

    def add(
        self, new_windows: dict[int, list[ContextWindow]], is_last: bool = False
    ) -> Iterator[pa.RecordBatch]:
        """Buffer windows and yield rows for completed steps. ``is_last`` flushes partial steps."""
        rows = []
        for size, pending in self._waiting.items():
            windows = sorted(
                pending + new_windows.get(size, []), key=_attention_cost, reverse=True
            )
            batch_size = self._step_tokens // size
            num_ready = (
                len(windows) if is_last else len(windows) // batch_size * batch_size
            )
            for start in range(0, num_ready, batch_size):
                rows.extend(self._step(windows[start : start + batch_size], size))
            self._waiting[size] = windows[num_ready:]
        if rows:
            yield pa.record_batch(list(map(list, zip(*rows))), schema=PIECE_SCHEMA)

    def _step(self, windows: list[ContextWindow], size: int) -> Iterator[tuple]:
        """Assign windows, sorted by descending cost, to ranks in snake order to balance load."""
        step_id = next(self._step_ids)
        for index, window in enumerate(windows):
            round_index, position = divmod(index, self._ranks)
            rank = self._ranks - 1 - position if round_index % 2 else position
            sequence_id, offset = next(self._sequence_ids), 0
            for piece in window:
                doc_fields = piece.doc_id, piece.start, len(piece), piece.doc_tokens
                yield *doc_fields, sequence_id, offset, size, step_id, rank, piece.ids.tobytes()
                offset += len(piece)


def _attention_cost(window: ContextWindow) -> int:
    return sum(len(piece) ** 2 for piece in window)

"""Format conversations as training windows within a token budget, using only the DataFrame API.

Prefix sums of token counts give each turn an offset, and offsets are bucketed into fixed-width
cells. The turns that start in a cell form a span; if the last turn would exceed the budget, it gets
its own span. A window consists of the system turn, recent history and one span. The loss mask
covers only the span's assistant texts, so each is trained on exactly once.

A turn is rendered as ``<turn role="user">text</turn>`` followed by a newline. ``&`` and ``<`` are
escaped as character references, so a text cannot close its turn or inject another.

No task holds an entire long conversation: prefix sums are computed in slices, and turns are
collected per cell.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_join,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    element_at,
    explode,
    expr,
    greatest,
    least,
    length,
    lit,
    regexp_count,
    regexp_extract_all,
    replace,
    sequence,
    size,
    sort_array,
    struct,
    substring,
    transform,
    when,
    xxhash64,
    zip_with,
)

from waybill.llm.rows import text_col
from waybill.operators.ordered import Measure, total, with_running_aggregates

SYSTEM, ASSISTANT = "system", "assistant"

OPEN_TURN = '<turn role="'
CLOSE_ROLE = '">'
CLOSE_TURN = "</turn>\n"
TURN_PATTERN = f'{OPEN_TURN}([^"]*){CLOSE_ROLE}([^<]*){CLOSE_TURN}'
TEXT_ESCAPES = (("&", "&amp;"), ("<", "&lt;"))
ROLE_ESCAPES = (*TEXT_ESCAPES, ('"', "&quot;"))

# Token overhead of a turn's tags and role.
MARKER_TOKENS = 4

_TURN_ORDER = ["is_unnumbered", "turn", "tie_break"]


def estimated_tokens(text: Column) -> Column:
    """Estimate one token per four alphanumerics in a word and one per other non-space character."""
    return regexp_count(text, lit(r"[\p{L}\p{N}]{1,4}|\S"))


def format_windows(
    turns: DataFrame,
    max_tokens: int = 2048,
    history_tokens: int = 512,
    count_tokens: Callable[[Column], Column] = estimated_tokens,
) -> DataFrame:
    """Build training windows from rows of ``conv_id``, ``turn``, ``role`` and ``text``.

    Each window has ``conv_id``; ``first_turn``, the index of its first new turn in the conversation;
    ``repeated_turns``, the number of context-only turns before it; ``tokens``; ``text``; and
    ``loss_spans``, each with a zero-based ``start`` and a ``length`` in code points.

    A system turn is retained if it opens the conversation. Turns are never truncated or dropped: a
    window exceeds ``max_tokens`` only if its single new turn does not fit with the system turn, or
    if the system turn and history leave less than a quarter of the budget. Null texts and roles are
    treated as empty, and rows with a null id form one conversation. Unnumbered turns sort last, and
    turns with duplicate numbers are all kept, in a deterministic order.
    """
    if not 0 <= 2 * history_tokens <= max_tokens:
        raise ValueError("History may take at most half of the budget")
    indexed = _with_turn_offsets(
        _render_turns(turns, count_tokens), max_tokens, history_tokens
    )

    cell = col("cell")
    offset = col("offset")
    stride = col("stride")
    in_overlap = ~col("is_system") & (offset >= (cell + 1) * stride - history_tokens)
    exceeds_budget = offset + col("part.tokens") > cell * stride + col("room")
    span_id = when(col("host") == cell, exceeds_budget.cast("int"))
    turn_info = struct("place", "offset", "is_system", span_id.alias("span"), "part")
    cells = (
        indexed.withColumn(
            "host", explode(sequence(cell, cell + in_overlap.cast("int")))
        )
        .groupBy("conv_id", "host")
        .agg(
            sort_array(collect_list(turn_info)).alias("turns"),
            F.first("system").alias("system"),
        )
    )

    def get_span(index: int) -> Column:
        return F.filter("turns", lambda turn: turn["span"] == index)

    spans = F.filter(array(get_span(0), get_span(1)), lambda span: size(span) > 0)
    return _build_windows(
        cells.withColumn("new", explode(spans)), max_tokens, history_tokens
    )


def _render_turns(
    turns: DataFrame, count_tokens: Callable[[Column], Column]
) -> DataFrame:
    """Return each turn's sort keys and ``part``: role, opening tag, escaped text and token count."""
    role, text = text_col("role"), text_col("text")
    escaped = turns.select(
        col("conv_id").cast("long").alias("conv_id"),
        col("turn").isNull().alias("is_unnumbered"),
        col("turn").cast("long").alias("turn"),
        xxhash64(role, text).alias("tie_break"),
        role.alias("role"),
        _escape(text, TEXT_ESCAPES).alias("body"),
    )
    open_tag = concat(
        lit(OPEN_TURN), _escape(col("role"), ROLE_ESCAPES), lit(CLOSE_ROLE)
    )
    num_tokens = count_tokens(col("body")).cast("long") + MARKER_TOKENS
    part = struct("role", open_tag.alias("head"), "body", num_tokens.alias("tokens"))
    return escaped.select("conv_id", *_TURN_ORDER, part.alias("part"))


def _with_turn_offsets(
    rendered: DataFrame, max_tokens: int, history_tokens: int
) -> DataFrame:
    """Add each turn's ``place``, ``offset`` and ``cell``, and the conversation's ``system`` turn.

    Offsets start below zero because the first window has no history and can use that budget for
    new turns. Cells are smaller than the span budget, so a turn that crosses a cell boundary
    usually still fits.
    """
    system_part = when(col("part.role") == SYSTEM, col("part"))
    keyed_turn = struct(*_TURN_ORDER, system_part.alias("system"))
    measures = {
        "place": total(lit(1)),
        "before": total("part.tokens"),
        "opening": Measure(keyed_turn, F.min, lambda _: F.min(keyed_turn), least),
    }
    reserved_tokens = history_tokens + _system_tokens()
    return (
        with_running_aggregates(rendered, ["conv_id"], _TURN_ORDER, measures)
        .withColumn("system", coalesce("opening", keyed_turn)["system"])
        .withColumn("is_system", (col("place") == 0) & col("system").isNotNull())
        .withColumn("offset", col("before") - reserved_tokens)
        .withColumn(
            "room", greatest(max_tokens - reserved_tokens, lit(max_tokens // 4 + 1))
        )
        .withColumn("stride", ceil(col("room") * 0.75))
        .withColumn("cell", expr("greatest(offset, 0) div stride"))
    )


def _build_windows(spans: DataFrame, max_tokens: int, history_tokens: int) -> DataFrame:
    first = element_at("new", 1)
    last = element_at("new", -1)
    end = last["offset"] + last["part"]["tokens"]
    min_offset = greatest(
        first["offset"] - history_tokens, end + _system_tokens() - max_tokens
    )
    history = F.filter(
        "turns",
        lambda turn: ~turn["is_system"]
        & turn["offset"].between(min_offset, first["offset"] - 1),
    )
    system_prefix = array_compact(array(when(first["place"] > 0, col("system"))))
    num_context_turns = size("parts") - size("new")

    def render_part(part: Column) -> Column:
        return concat(part["head"], part["body"], lit(CLOSE_TURN))

    def append_start(starts: Column, part: Column) -> Column:
        return concat(starts, array(element_at(starts, -1) + length(render_part(part))))

    def get_loss_span(part: Column, index: Column) -> Column:
        start = col("starts")[index] + length(part["head"])
        span = struct(start.alias("start"), length(part["body"]).alias("length"))
        return when((index >= num_context_turns) & (part["role"] == ASSISTANT), span)

    return (
        spans.withColumn(
            "parts", concat(system_prefix, history["part"], col("new.part"))
        )
        .withColumn(
            "starts", aggregate("parts", lit([0]).cast("array<int>"), append_start)
        )
        .select(
            "conv_id",
            first["place"].alias("first_turn"),
            num_context_turns.alias("repeated_turns"),
            aggregate(
                "parts.tokens", lit(0).cast("long"), lambda acc, x: acc + x
            ).alias("tokens"),
            array_join(transform("parts", render_part), "").alias("text"),
            array_compact(transform("parts", get_loss_span)).alias("loss_spans"),
        )
    )


def parse_windows(windows: DataFrame) -> DataFrame:
    """Parse each window, adding its ``new_turns`` and the ``loss_text`` its loss mask covers."""

    def parse_turn(role: Column, body: Column) -> Column:
        role = _unescape(role, ROLE_ESCAPES)
        text = _unescape(body, TEXT_ESCAPES)
        return struct(role.alias("role"), text.alias("text"))

    def extract_span_text(span: Column) -> Column:
        return _unescape(
            substring("text", span["start"] + 1, span["length"]), TEXT_ESCAPES
        )

    roles, bodies = (
        regexp_extract_all("text", lit(TURN_PATTERN), group) for group in (1, 2)
    )
    turns = zip_with(roles, bodies, parse_turn)
    return windows.withColumns(
        {
            "new_turns": F.filter(
                turns, lambda _, index: index >= col("repeated_turns")
            ),
            "loss_text": array_join(transform("loss_spans", extract_span_text), ""),
        }
    )


def _system_tokens() -> Column:
    return coalesce("system.tokens", lit(0))


def _escape(text: Column, escapes: Sequence[tuple[str, str]]) -> Column:
    for search, replacement in escapes:
        text = replace(text, lit(search), lit(replacement))
    return text


def _unescape(text: Column, escapes: Sequence[tuple[str, str]]) -> Column:
    return _escape(text, [(entity, char) for char, entity in reversed(escapes)])

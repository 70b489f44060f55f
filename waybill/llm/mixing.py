"""Mix sources to target weights and write the mix to shuffled shards, using only DataFrame APIs.

1. Each source gets a target word count based on its weight, capped at a maximum number of epochs.
2. Its documents are put in a seeded order, repeated for each epoch, truncated at the target and
   divided into blocks. The number of blocks is the source's quota.
3. A binary tree splits the quotas across shards. Each node samples its left child from the
   multivariate hypergeometric distribution, so a shard's composition is distributed as if all
   blocks had been shuffled globally, while every quota and every shard's block count is met
   exactly. Sources are grouped into bundles of bounded size, with one tree per bundle.
4. Each shard takes its own range of every source's permuted blocks and shuffles them locally.

All steps operate on narrow rows and all randomness is hash-based, so task retries and reruns are
deterministic. Large sources are distributed over many tasks, and the source count is unlimited.
"""

import math
from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    call_function,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    floor,
    greatest,
    inline,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    regexp_count,
    row_number,
    sequence,
    sha2,
    shiftright,
    shiftrightunsigned,
    size,
    sort_array,
    sqrt,
    struct,
    try_divide,
    unhex,
    when,
    xxhash64,
    zip_with,
)

from waybill.llm.rows import DOC_KEY, doc_key, doc_id_col, text_col, join_documents
from waybill.operators.groups import lookup_join, get_shuffle_partitions
from waybill.operators.ordered import total, with_running_aggregates
from waybill.workspace import materialize

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Maximum sources per bundle. Each tree node stores its sources' quotas in a single row.
BUNDLE_SOURCES = 1024

# A prime larger than any quota, so multiplying by it modulo the quota permutes a source's blocks.
_PRIME = (1 << 61) - 1
_LEVELS_PER_STAGE = 6


def named_weights(weights: Mapping[str | None, float]) -> Column:
    """Look up each source's weight by name, defaulting to 0."""
    source = col("source")
    cases = [
        when(source.eqNullSafe(name), float(weight)) for name, weight in weights.items()
    ]
    return coalesce(*cases, lit(0.0))


def cycling_weights(*weights: float) -> Column:
    """Assign weights round-robin to sources sorted by code point, nulls last."""
    return lit([float(weight) for weight in weights])[col("source_rank") % len(weights)]


@dataclass(frozen=True)
class Mix:
    """A sampling plan for ``docs``.

    ``sized`` has one row per document. ``draws`` has one row per sampled occurrence, with its
    ``epoch``, number of words ``taken``, ``block``, ``shard`` and ``position`` in that shard.
    """

    docs: DataFrame
    key: list[Column]
    sized: DataFrame
    draws: DataFrame

    def report(self) -> DataFrame:
        """Return each document's size, source size and target, sampled word count and shards."""
        usage = self.draws.groupBy("serial").agg(
            F.sum("taken").alias("taken"),
            sort_array(collect_list("shard")).alias("shards"),
        )
        return self.sized.join(usage, "serial", "left").select(
            "doc_id",
            "size",
            "source_size",
            "target",
            coalesce("taken", lit(0)).alias("taken"),
            "source",
            coalesce("shards", array()).alias("shards"),
        )

    def documents(self) -> DataFrame:
        """Return the sampled rows of ``docs``, grouped by shard and shuffled within each shard.

        Texts are never truncated: the one sample per source that crosses the target is included
        in full if at least half of it falls within the target.
        """
        selected = self.draws.filter(2 * col("taken") >= col("size"))
        return (
            join_documents(
                selected.select(*DOC_KEY, "shard", "position"), self.docs, self.key
            )
            .repartitionById(get_shuffle_partitions(selected), col("shard").cast("int"))
            .sortWithinPartitions("shard", "position")
            .select("document.*")
        )


def mix_sources(
    docs: DataFrame,
    weight: Column,
    budget: float = 1.0,
    max_epochs: float = 1.0,
    block_words: int = 2048,
    shard_blocks: int = 256,
    seed: int = 0,
    id_column: str = "doc_id",
    text_column: str = "text",
    source_column: str = "source",
) -> Mix:
    """Plan a mix of ``budget`` times the corpus word count, with up to ``shard_blocks`` per shard.

    ``weight`` is an expression over ``source``, ``source_size`` and ``source_rank``. Each source
    contributes exactly its rounded target, and no document is sampled more than
    ``ceil(max_epochs)`` times. Null is treated as its own source. Null and empty texts have no
    words and are never sampled. A long document is assigned to the block where it starts, and
    duplicate rows are counted separately.
    """
    text = text_col(text_column)
    source = col(source_column).cast("string")
    key = doc_key(id_column, text, source)
    doc_sizes = materialize(
        docs.select(
            *key,
            monotonically_increasing_id().alias("serial"),
            doc_id_col(id_column),
            source.alias("source"),
            regexp_count(text, lit(WORD_PATTERN)).cast("long").alias("size"),
        )
    )
    source_sizes = materialize(
        doc_sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    )
    # Join on a hash of the name so the broadcast size is bounded by the number of sources.
    source_key = coalesce(unhex(sha2("source", 256)), lit(b"")).alias("source_key")
    sources = materialize(
        compute_source_targets(source_sizes, weight, budget, max_epochs)
        .select(source_key, "source_rank", "source_size", "target")
        .withColumn("words", F.round("target").cast("long"))
        .withColumn(
            "quota", _integer_divide(col("words") + block_words - 1, block_words)
        )
    )
    sized_docs = lookup_join(
        doc_sizes.select("*", source_key), sources, ["source_key"], ["serial"], "inner"
    )

    slots = split_quotas(sources, shard_blocks, seed).select(
        "source_rank",
        "shard",
        explode(sequence("first", col("first") + col("quota") - 1)).alias("slot"),
    )
    # Force a sort-merge join: Spark estimates the size from the few root rows and would broadcast.
    slots = slots.hint("merge")
    shard_window = Window.partitionBy("shard").orderBy(
        xxhash64("lot", "start"), "serial", "epoch"
    )
    draws = (
        _build_document_draws(sized_docs, block_words, seed)
        .join(slots, ["source_rank", "slot"])
        .withColumn("position", row_number().over(shard_window) - 1)
        .select(*doc_sizes.columns, "epoch", "taken", "block", "shard", "position")
    )
    return Mix(docs, key, sized_docs, draws)


def compute_source_targets(
    source_sizes: DataFrame, weight: Column, budget: float, max_epochs: float
) -> DataFrame:
    """Add ``source_rank`` and a weighted ``target``, redistributing any excess over the epoch cap.

    Uses water-filling: the words per unit of weight increase as sources reach their caps and the
    remaining budget goes to the others. Each iteration runs one aggregation over the sources. This
    is Newton's method, so it converges in a few iterations.
    """
    flagged = source_sizes.withColumn("is_unnamed", col("source").isNull())
    ranked = with_running_aggregates(
        flagged, [], ["is_unnamed", "source"], {"source_rank": total(lit(1))}
    )
    weighted = materialize(ranked.drop("is_unnamed").withColumn("weight", weight))

    cap = col("source_size") * float(max_epochs)
    word_budget = F.sum("source_size") * float(budget)
    words_per_weight = 0.0
    while True:
        share = col("weight") * words_per_weight
        remaining_budget = word_budget - F.sum(when(share >= cap, cap).otherwise(0))
        uncapped_weight = F.sum(when(share < cap, col("weight")))
        estimate = (
            weighted.agg(try_divide(remaining_budget, uncapped_weight)).first()[0]
            or 0.0
        )
        if not estimate > words_per_weight:
            return weighted.withColumn("target", least(cap, share))
        words_per_weight = estimate


def split_quotas(sources: DataFrame, shard_blocks: int, seed: int) -> DataFrame:
    """Allocate ``quota`` slots starting at ``first`` to each ``shard`` and ``source_rank``."""
    active_sources = sources.filter(col("quota") > 0)
    num_sources, num_blocks = active_sources.agg(F.count("*"), F.sum("quota")).first()
    num_shards = math.ceil((num_blocks or 1) / shard_blocks)
    low = col("low")
    high = col("high")
    parts = col("parts")
    bundle = col("bundle")
    middle = _integer_divide(low + high + 1, 2)

    def count_blocks_before(shard: Column) -> Column:
        """Count the bundle's blocks in shards ``[low, shard)`` under round-robin assignment."""

        def count_in_prefix(length: Column) -> Column:
            remainder = least(length % num_shards, shard) - least(
                length % num_shards, low
            )
            return _integer_divide(length, num_shards) * (shard - low) + remainder

        return count_in_prefix(bundle["stop"]) - count_in_prefix(bundle["start"])

    def build_child(
        start: Column, stop: Column, allocate: Callable[[Column, Column], Column]
    ) -> Column:
        child_parts = F.filter(
            zip_with(parts, "drawn", allocate), lambda part: part["quota"] > 0
        )
        return struct(
            start.alias("low"), stop.alias("high"), child_parts.alias("parts")
        )

    node_seed = xxhash64(lit(seed), bundle, low, high)
    left_quotas = _sample_multivariate_hypergeometric(
        parts["quota"],
        count_blocks_before(high),
        count_blocks_before(middle),
        node_seed,
    )
    children = array(
        build_child(
            low,
            middle,
            lambda p, left: _quota_struct(p["source_rank"], p["first"], left),
        ),
        build_child(
            middle,
            high,
            lambda p, left: _quota_struct(
                p["source_rank"], p["first"] + left, p["quota"] - left
            ),
        ),
    )

    nodes = _build_root_nodes(
        active_sources, math.ceil((num_sources or 1) / BUNDLE_SOURCES), num_shards
    )
    for level in range((num_shards - 1).bit_length()):
        if level and level % _LEVELS_PER_STAGE == 0:
            nodes = materialize(nodes).repartition(
                get_shuffle_partitions(nodes), bundle, low
            )
        child_nodes = nodes.withColumn("drawn", left_quotas).select(
            bundle, inline(children)
        )
        nodes = child_nodes.filter(size(parts) > 0)
    return nodes.select(low.alias("shard"), inline(parts))


def _build_root_nodes(
    sources: DataFrame, num_bundles: int, num_shards: int
) -> DataFrame:
    """Build a root node spanning all shards per ``bundle``, keyed by its global block range."""
    zero = lit(0).cast("long")
    by_bundle = sources.groupBy((col("source_rank") % num_bundles).alias("number"))
    stop = F.sum("blocks").over(Window.orderBy("number"))
    block_range = struct((stop - col("blocks")).alias("start"), stop.alias("stop"))
    block_ranges = by_bundle.agg(F.sum("quota").alias("blocks")).withColumn(
        "bundle", block_range
    )
    parts = sort_array(
        collect_list(_quota_struct(col("source_rank"), zero, col("quota")))
    )
    return (
        by_bundle.agg(parts.alias("parts"))
        .join(block_ranges, "number")
        .select("bundle", zero.alias("low"), (zero + num_shards).alias("high"), "parts")
    )


def _quota_struct(source_rank: Column, first: Column, quota: Column) -> Column:
    return struct(
        source_rank.alias("source_rank"), first.alias("first"), quota.alias("quota")
    )


def _sample_multivariate_hypergeometric(
    counts: Column, population: Column, draws: Column, seed: Column
) -> Column:
    """Sample per-category counts without replacement, one category at a time."""

    def build_state(population: Column, draws: Column, sampled: Column) -> Column:
        return struct(
            population.alias("balls"), draws.alias("draws"), sampled.alias("drawn")
        )

    def sample_category(acc: Column, count: Column) -> Column:
        return _sample_hypergeometric(
            acc["balls"],
            count,
            acc["draws"],
            xxhash64(seed, acc["balls"]),
            lambda k: build_state(
                acc["balls"] - count, acc["draws"] - k, concat(acc["drawn"], array(k))
            ),
        )

    initial = build_state(population, draws, array().cast("array<long>"))
    return aggregate(counts, initial, sample_category, lambda acc: acc["drawn"])


def _sample_hypergeometric(
    population: Column,
    successes: Column,
    draws: Column,
    seed: Column,
    finish: Callable[[Column], Column],
) -> Column:
    """Sample a success count from the hypergeometric distribution and apply ``finish`` to it.

    Uses weighted reservoir sampling: each candidate count, in order, replaces the current sample
    with probability equal to its share of the cumulative mass. This requires only the ratio of
    consecutive probabilities. Counts more than ``max_deviation`` from the mean are skipped, as
    their probability is below the resolution of a 53-bit random value.
    """
    mean = successes / population * draws
    max_deviation = 10 * sqrt(mean) + 30
    min_k = greatest(
        lit(0), draws + successes - population, floor(mean - max_deviation)
    )
    max_k = least(successes, draws, ceil(mean + max_deviation))

    def build_state(k: Column, inverse_prob: Column) -> Column:
        return struct(k.alias("hits"), inverse_prob.alias("odds"))

    def update_sample(acc: Column, k: Column) -> Column:
        pmf_ratio = (
            k
            / (successes - k + 1)
            * (population - successes - draws + k)
            / (draws - k + 1)
        )
        inverse_prob = 1 + acc["odds"] * pmf_ratio
        uniform = shiftrightunsigned(xxhash64(seed, k), 11) / float(1 << 53)
        return build_state(
            when(uniform * inverse_prob < 1, k).otherwise(acc["hits"]), inverse_prob
        )

    initial = build_state(min_k, lit(0.0))
    return aggregate(
        sequence(min_k, max_k), initial, update_sample, lambda acc: finish(acc["hits"])
    )


def _build_document_draws(
    sized_docs: DataFrame, block_words: int, seed: int
) -> DataFrame:
    """Return one row per sampled occurrence, with its block and the block's permuted ``slot``."""
    hashed_docs = sized_docs.filter(col("size") > 0).withColumn(
        "lot", xxhash64(lit(seed), *DOC_KEY)
    )
    last_epoch = _integer_divide(col("words") - col("offset") - 1, col("source_size"))
    shift = xxhash64(lit(seed), "source_rank")
    slot = pmod(col("block").cast("decimal(18)") * _PRIME + shift, col("quota"))
    return (
        _with_word_offsets(hashed_docs)
        .filter(col("offset") < col("words"))
        .withColumn("epoch", explode(sequence(lit(0), last_epoch)))
        .withColumn("start", col("epoch") * col("source_size") + col("offset"))
        .withColumn("taken", least("size", col("words") - col("start")))
        .withColumn("block", _integer_divide(col("start"), block_words))
        .withColumn("slot", slot.cast("long"))
    )


def _with_word_offsets(hashed_docs: DataFrame) -> DataFrame:
    """Add ``offset``, the exclusive running word count per source, ordered by the ``lot`` hash.

    The hashes are uniform, so their leading bits split even the largest source into balanced
    buckets. Each bucket is summed independently, then offset by the total of the preceding buckets.
    """
    bucket_keys = ["source_rank", "stretch"]
    bucket_bits = get_shuffle_partitions(hashed_docs).bit_length() + 1
    bucketed = hashed_docs.withColumn("stretch", shiftright("lot", 64 - bucket_bits))

    def sum_preceding_words(window: WindowSpec) -> Column:
        return F.sum("size").over(window) - col("size")

    bucket_sizes = bucketed.groupBy(*bucket_keys).agg(F.sum("size").alias("size"))
    bucket_offset = sum_preceding_words(
        Window.partitionBy("source_rank").orderBy("stretch")
    ).alias("first_word")
    local_offset = sum_preceding_words(
        Window.partitionBy(*bucket_keys).orderBy("lot", "serial")
    )
    joined = bucketed.join(
        bucket_sizes.select(*bucket_keys, bucket_offset), bucket_keys
    )
    return joined.withColumn("offset", col("first_word") + local_offset)


def _integer_divide(dividend: Column, divisor: Column | int) -> Column:
    return call_function("div", dividend, lit(divisor))

"""Group near-duplicate documents with an exact Jaccard similarity join on word shingles.

Based on Rong et al., "Efficient and Scalable Processing of String Similarity Join" (2013). The
prefixes of two similar sets overlap under every global ordering. Prefixes under the rarest-first
ordering are indexed to generate candidates, prefixes under the other orderings act as additional
filters, and only pairs that pass every filter are verified against their full shingle sets.

Large duplicate clusters are not expanded into all pairs. Identical sets are collapsed into one
node. In a large index bucket, members are first compared with a single leader, and a second pass
checks only the pairs not already connected through a leader. No edge that could change a group
is skipped. Large buckets are salted, and adaptive query execution (AQE) splits joins that are
skewed by a high-degree leader.
"""

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    array_min,
    arrays_overlap,
    ceil,
    coalesce,
    col,
    count,
    explode,
    least,
    lit,
    min_by,
    monotonically_increasing_id,
    pmod,
    posexplode,
    sequence,
    size,
    struct,
    when,
    xxhash64,
    zip_with,
)

from waybill.llm.arrays import list_column, split_batches
from waybill.llm.rows import (
    DOC_KEY,
    body_col,
    doc_key,
    doc_id_col,
    text_col,
    limit_arrow_batch_size,
    join_documents,
)
from waybill.llm.shingles import (
    SLICE_BYTES,
    build_set_profiles,
    shingle_frequencies,
    shingle_sets,
)
from waybill.operators.graphs import (
    symmetrize_edges,
    connected_components,
    to_undirected_edges,
)
from waybill.operators.groups import with_group_totals
from waybill.workspace import Scratch, materialize

# Buckets above this size count as large. Salting targets SALT_MEMBERS members per salt value.
LARGE_BUCKET_THRESHOLD = 8
SALT_MEMBERS = 512


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    orders: int = 3,
    count_links: bool = False,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Assign each document to a group of near-duplicates.

    Returns ``doc_id``, ``n_shingles``, ``component_id``, ``group_size``, ``kept`` and the document
    key for each input row.

    Two documents are linked if the Jaccard similarity of their shingle sets is at least
    ``threshold``, and each connected component is a group. ``component_id`` is the group's
    smallest non-null id, and exactly one row with that id is marked ``kept``. Words are split on
    ASCII whitespace, with A-Z lowercased. A text with fewer than ``shingle_words`` words yields a
    single shingle. A text that is null or has no words yields an empty set and forms its own
    group, even if an identical row exists.

    ``count_links`` adds ``n_links``, the number of other rows linked to each row. This requires
    verifying every link between distinct sets, which is quadratic in the size of a cluster.
    """
    if not 0 < threshold <= 1 or orders < 2 or shingle_words < 1:
        raise ValueError(
            "Needs a threshold in (0, 1], two orders and one word at least"
        )
    limit_arrow_batch_size(docs.sparkSession)
    similarity = Fraction(threshold).limit_denominator(10_000)
    key_cols = doc_key(id_column, text_col(text_column))
    bodies = docs.select(*key_cols, doc_id_col(id_column), body_col(text_column))

    with Scratch(docs.sparkSession) as scratch:
        profiles = scratch.store(
            _build_profiles(bodies, shingle_words, similarity, orders)
        )
        members = scratch.store(_collapse_identical_sets(profiles))
        nodes = members.filter(col("serial") == col("node"))
        node_profiles = profiles.join(nodes, "serial", "left_semi").select(
            "serial", "size", "rarest"
        )
        postings = scratch.store(
            _build_inverted_index(scratch.store(node_profiles), scratch)
        )
        prefixes = profiles.select(col("serial").alias("node"), "prefixes")

        is_large_bucket = (col("members") > LARGE_BUCKET_THRESHOLD) & lit(
            not count_links
        )
        is_leader = col("node") == col("leader")
        pairs = _generate_candidate_pairs(
            postings.withColumn("label", col("node")), ~is_large_bucket | is_leader
        )
        first_pass_pairs = scratch.store(
            _filter_candidate_pairs(pairs, prefixes, similarity)
        )

        large_bucket_postings = postings.filter(is_large_bucket)
        candidate_nodes = large_bucket_postings.select("node").union(
            first_pass_pairs.select(explode(array("one", "other")))
        )
        candidate_keys = nodes.join(
            candidate_nodes.distinct(), "node", "left_semi"
        ).select(*DOC_KEY, "node")
        sets = scratch.store(_build_shingle_sets(bodies, candidate_keys, shingle_words))
        first_pass_edges = scratch.store(_verified(first_pass_pairs, sets, similarity))

        labelled_postings = scratch.store(
            _label_large_bucket_postings(
                large_bucket_postings, scratch.store(_assign_labels(first_pass_edges))
            )
        )
        pairs = _generate_candidate_pairs(labelled_postings, col("is_outside"))
        second_pass_edges = _verified(
            _filter_candidate_pairs(pairs, prefixes, similarity), sets, similarity
        )
        graph = scratch.store(
            to_undirected_edges(
                first_pass_edges.union(second_pass_edges), "one", "other"
            )
        )
        if count_links:
            members = _with_link_counts(members, graph, scratch)
        return materialize(_build_groups(members, connected_components(graph)))


def drop_near_duplicates(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    **options: object,
) -> DataFrame:
    """Keep one row, with all its columns, per group from :func:`find_near_duplicate_groups`."""
    groups = find_near_duplicate_groups(
        docs, id_column=id_column, text_column=text_column, **options
    )
    canonical_keys = groups.filter("kept").select(*DOC_KEY)
    return join_documents(
        canonical_keys, docs, doc_key(id_column, text_col(text_column))
    ).select("document.*")


def _build_profiles(
    bodies: DataFrame, width: int, similarity: Fraction, orders: int
) -> DataFrame:
    frequencies = bodies.sparkSession.sparkContext.broadcast(
        shingle_frequencies(bodies, width)
    )

    def profile_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, "body", SLICE_BYTES):
            sets = shingle_sets(batch["body"], width)
            passthrough_cols = {name: batch[name] for name in (*DOC_KEY, "doc_id")}
            yield pa.record_batch(
                passthrough_cols
                | build_set_profiles(sets, frequencies.value, similarity, orders - 1)
            )

    schema = (
        "key_id long, key_hash long, doc_id long, size long, digest binary, "
        "rarest array<long>, prefixes array<array<int>>"
    )
    return bodies.mapInArrow(profile_batches, schema).withColumn(
        "serial", monotonically_increasing_id()
    )


def _collapse_identical_sets(profiles: DataFrame) -> DataFrame:
    """Assign each row a ``node``: the lowest ``serial`` among rows with the same non-empty set."""
    rows = profiles.drop("rarest", "prefixes")
    node = when(col("size") > 0, col("first")).otherwise(col("serial"))
    return with_group_totals(
        rows, ["digest"], ["serial"], first=(F.min, "serial")
    ).select(*DOC_KEY, "doc_id", "size", "serial", node.alias("node"))


def _build_inverted_index(profiles: DataFrame, scratch: Scratch) -> DataFrame:
    """Build the inverted index of prefix shingles, dropping single-member buckets.

    A bucket's leader is the member with the shingle earliest in its prefix. It therefore has the
    fewest rarer shingles and is the most likely original in a cluster of edited copies. Buckets
    are materialized first because AQE cannot split a skewed join that reads from an aggregate.
    """
    postings = profiles.select(
        col("serial").alias("node"),
        "size",
        posexplode("rarest").alias("place", "shingle"),
    )
    buckets = postings.groupBy("shingle").agg(
        count("*").alias("members"), min_by("node", "place").alias("leader")
    )
    return postings.join(scratch.store(buckets.filter(col("members") > 1)), "shingle")


def _generate_candidate_pairs(postings: DataFrame, is_probe: Column) -> DataFrame:
    """Pair each probe posting with the members of its bucket that have a different label."""
    num_salts = ceil(col("members") / SALT_MEMBERS)
    posting = struct("node", "label", "size", "place", is_probe.alias("probes"))
    probe_side = postings.filter(is_probe).select(
        "shingle",
        explode(sequence(lit(0), num_salts - 1)).alias("salt"),
        posting.alias("one"),
    )
    index_side = postings.select(
        "shingle",
        pmod(xxhash64("node"), num_salts).alias("salt"),
        posting.alias("other"),
        "members",
    )
    is_canonical_pair = ~col("other.probes") | (col("one.node") < col("other.node"))
    labels_differ = col("one.label") != col("other.label")
    return probe_side.join(index_side, ["shingle", "salt"]).filter(
        is_canonical_pair & labels_differ
    )


def _filter_candidate_pairs(
    candidates: DataFrame, prefixes: DataFrame, similarity: Fraction
) -> DataFrame:
    """Return the distinct node pairs that pass the filters for every ordering.

    The first ordering uses a positional filter: enough shingles must follow the shared one in both
    sets. A similar pair always passes at its first shared shingle. The filter also rejects sets
    whose sizes differ too much.
    """
    left, right = col("one"), col("other")
    max_overlap = least(left["size"] - left["place"], right["size"] - right["place"])
    pairs = (
        candidates.filter(
            _meets_jaccard_threshold(
                max_overlap, left["size"] + right["size"], similarity
            )
        )
        .groupBy(left["node"].alias("one"), right["node"].alias("other"))
        .agg(F.max("members").alias("members"))
    )
    prefix_overlaps = zip_with("of_one", "of_other", lambda a, b: arrays_overlap(a, b))
    return _filter_pairs_by_node_values(pairs, prefixes, array_min(prefix_overlaps))


def _verified(pairs: DataFrame, sets: DataFrame, similarity: Fraction) -> DataFrame:
    overlap = size(array_intersect("of_one", "of_other")).cast("long")
    size_sum = size("of_one").cast("long") + size("of_other")
    return _filter_pairs_by_node_values(
        pairs, sets, _meets_jaccard_threshold(overlap, size_sum, similarity)
    )


def _meets_jaccard_threshold(
    overlap: Column, size_sum: Column, similarity: Fraction
) -> Column:
    """Check ``overlap / (size_sum - overlap) >= similarity`` using integer arithmetic."""
    return (
        overlap * (similarity.denominator + similarity.numerator)
        >= size_sum * similarity.numerator
    )


def _filter_pairs_by_node_values(
    pairs: DataFrame, node_values: DataFrame, condition: Column
) -> DataFrame:
    """Filter pairs on per-node values. The leader's value is joined last to avoid shuffling it."""
    return (
        pairs.join(node_values.toDF("other", "of_other"), "other")
        .join(node_values.toDF("one", "of_one"), "one")
        .filter(condition)
        .select("one", "other", "members")
    )


def _build_shingle_sets(
    bodies: DataFrame, candidate_keys: DataFrame, width: int
) -> DataFrame:
    """Recompute full shingle sets from the text, only for the few nodes that need verification."""

    def shingle_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, "body", SLICE_BYTES):
            sets = [
                hashes.view(np.int64) for hashes in shingle_sets(batch["body"], width)
            ]
            yield pa.record_batch(
                {"node": batch["node"], "shingles": list_column(sets)}
            )

    candidate_bodies = (
        bodies.drop("doc_id").dropDuplicates(DOC_KEY).join(candidate_keys, DOC_KEY)
    )
    return candidate_bodies.select("node", "body").mapInArrow(
        shingle_batches, "node long, shingles array<long>"
    )


def _assign_labels(edges: DataFrame) -> DataFrame:
    """Label each node with the probe node of its match in the largest bucket.

    Nodes that share a label are connected.
    """
    return (
        edges.select(explode(array("one", "other")).alias("node"), "members", "one")
        .groupBy("node")
        .agg(F.max(struct("members", "one"))["one"].alias("label"))
    )


def _label_large_bucket_postings(postings: DataFrame, labels: DataFrame) -> DataFrame:
    """Label the postings of large buckets, excluding the leaders.

    ``is_outside`` flags postings whose label differs from their leader's. If two postings in a
    bucket have different labels, at least one of them is flagged.
    """
    return (
        postings.filter(col("node") != col("leader"))
        .join(labels, "node", "left")
        .join(labels.toDF("leader", "leading"), "leader", "left")
        .withColumn("label", coalesce("label", "node"))
        .withColumn("is_outside", col("label") != coalesce("leading", "leader"))
    )


def _with_link_counts(
    members: DataFrame, graph: DataFrame, scratch: Scratch
) -> DataFrame:
    """Add ``n_links``: the number of other rows in the same node or in neighbouring nodes."""
    node_sizes = scratch.store(members.groupBy(col("node").alias("neighbour")).count())
    adjacency = symmetrize_edges(graph).union(
        node_sizes.select("neighbour", "neighbour")
    )
    link_counts = (
        adjacency.join(node_sizes, "neighbour").groupBy("node").agg(F.sum("count") - 1)
    )
    return members.join(scratch.store(link_counts.toDF("node", "n_links")), "node")


def _build_groups(members: DataFrame, components: DataFrame) -> DataFrame:
    component_members = members.join(components, "node", "left").withColumn(
        "component", coalesce("component", "node")
    )
    sort_key = struct(
        col("doc_id").isNull().alias("is_unnamed"), "doc_id", "key_hash", "serial"
    )
    return with_group_totals(
        component_members,
        ["component"],
        ["serial"],
        first=(F.min, sort_key),
        group_size=(F.sum, lit(1)),
    ).select(
        "doc_id",
        col("size").alias("n_shingles"),
        col("first.doc_id").alias("component_id"),
        "group_size",
        (col("serial") == col("first.serial")).alias("kept"),
        *members.drop("doc_id", "size", "serial", "node").columns,
    )

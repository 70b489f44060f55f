"""Pipeline that converts raw documents into packed training sequences.

Each stage consumes the full output of the previous stage. All stages except the last preserve the
schema of the documents table. Empty input produces an empty result.

Usage: ``spark-submit corpus_pipeline.py DATASET OUTPUT``.
"""

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession

from waybill.llm.exact_dedup import drop_exact_duplicates
from waybill.llm.jaccard import drop_near_duplicates
from waybill.llm.language import fit_network, filter_by_language_score
from waybill.llm.queries import read_table, build_training_mix, pack_training_sequences
from waybill.session import build_session
from waybill.workspace import Scratch, materialize


def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a classifier on the labelled rows and keep documents mostly in one known language.

    Null, empty and letterless texts are dropped. Unlabelled rows are scored like any other row.
    """
    return filter_by_language_score(docs, fit_network(docs))


def remove_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by exact text, keeping one row with the largest id. Null is treated as empty."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates, keeping the row with the smallest id in each connected component.

    Documents are linked when their five-word shingles have a Jaccard similarity of at least 0.8.
    Null texts and texts without words are never linked, so all of them are kept.
    """
    return drop_near_duplicates(docs, shingle_words=5, threshold=0.8)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample the training mix into shuffled shards. Each row is sampled zero, one or two times.

    A null source is treated as a separate source. Texts without words are never sampled.
    """
    return build_training_mix(docs).documents()


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all rows, including duplicates, and return the segments with their token ids.

    A null or empty text yields only the end-of-document token.
    """
    return pack_training_sequences(docs)


STAGES = [
    ("language_id", identify_languages),
    ("exact_dedup", remove_copies),
    ("jaccard_join", remove_near_copies),
    ("source_mixing", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on a dataset's documents, storing intermediate results as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    *upstream_stages, final_stage = (stage for _, stage in STAGES)
    with Scratch(spark) as scratch:
        for stage in upstream_stages:
            docs = scratch.store(stage(spark, docs, sf_dir))
        return materialize(final_stage(spark, docs, sf_dir))


if __name__ == "__main__":
    parser = ArgumentParser(
        description="Turn documents into packed training sequences."
    )
    parser.add_argument("dataset", help="folder that holds documents.parquet")
    parser.add_argument("output", help="new Parquet folder for the pieces")
    options = parser.parse_args()
    run(build_session(), options.dataset).write.parquet(options.output)

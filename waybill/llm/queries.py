"""Queries that run each corpus operator on a full table with its production settings.

The dataset is a directory containing the Parquet tables ``documents``, ``pages``, ``embeddings``
and ``conversations``. Queries for operators with large outputs report sizes and digests instead.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    col,
    collect_list,
    concat,
    count,
    crc32,
    length,
    lit,
    sha2,
    size,
    sort_array,
    struct,
    transform,
)

from waybill.llm.chat import format_windows, parse_windows
from waybill.llm.exact_dedup import find_duplicate_groups
from waybill.llm.jaccard import find_near_duplicate_groups
from waybill.llm.language import fit_network, predict_language
from waybill.llm.licenses import scan_licenses
from waybill.llm.main_text import fit_weights, main_text, sample_weakly_labelled_pages
from waybill.llm.mixing import Mix, cycling_weights, mix_sources
from waybill.llm.packing import pack_documents
from waybill.llm.repeats import remove_repeats
from waybill.llm.rows import DOC_KEY
from waybill.llm.search import quantize, top_k
from waybill.settings import require_settings

TOKENIZER_FILE = "byte_bpe_50k.json"
END_OF_DOCUMENT_ID = 1


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table from the dataset directory."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run stateful streaming deduplication and report the retained copy for each document."""
    # A file stream source requires a directory or glob, but the table may be a single file.
    groups = find_duplicate_groups(spark, f"{data_dir}/{{documents.parquet}}")
    return groups.withColumnRenamed("digest", "text_sha256")


def build_training_mix(docs: DataFrame) -> Mix:
    """Plan a mix of 1.5x the corpus, cycling source weights 3, 1, 2, with at most two epochs."""
    return mix_sources(docs, cycling_weights(3, 1, 2), budget=1.5, max_epochs=2)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's sampled word count and shards in the training mix."""
    return build_training_mix(read_table(spark, data_dir, "documents")).report()


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a language classifier on two thirds of the documents and predict on all of them."""
    docs = read_table(spark, data_dir, "documents")
    is_held_out = (crc32(col("doc_id").cast("string")) % 3).eqNullSafe(1)
    prediction = predict_language(fit_network(docs.filter(~is_held_out)))
    return docs.select(
        "doc_id", is_held_out.alias("held_out"), prediction.alias("guess")
    ).select("doc_id", "held_out", col("guess.lang").alias("lang_pred"), "guess.score")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main text using weights trained on pages with article markup."""
    pages = read_table(spark, data_dir, "pages")
    text = main_text(fit_weights(sample_weakly_labelled_pages(pages)))
    return pages.select("page_id", "url", text.alias("text")).withColumn(
        "n_chars", length("text").cast("long")
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the licenses declared in each document."""
    return scan_licenses(read_table(spark, data_dir, "documents"))


def pack_training_sequences(
    docs: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack sequences of up to 2,048 tokens. ``tokenizer_dir`` defaults to ``$TOKENIZER_DIR``."""
    tokenizer_dir = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    require_settings(TOKENIZER_DIR=tokenizer_dir)
    pieces = pack_documents(
        docs, os.path.join(tokenizer_dir, TOKENIZER_FILE), END_OF_DOCUMENT_ID
    )
    span_cols = pieces.columns[:3]
    other_cols = pieces.columns[3:]
    return pieces.select(*span_cols, crc32("token_ids").alias("ids_crc32"), *other_cols)


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents and return each piece's position and token id checksum."""
    return pack_training_sequences(read_table(spark, data_dir, "documents")).drop(
        "token_ids"
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 10 embeddings by inner product, using every 100th ``vec_id`` as a query."""
    embeddings = read_table(spark, data_dir, "embeddings")
    vectors = embeddings.select("vec_id", quantize(col("embedding")).alias("vector"))
    return top_k(vectors, vectors.filter(col("vec_id") % 100 == 0), k=10)


def compute_conversation_digests(turns: DataFrame, **format_options: int) -> DataFrame:
    """Format conversations into windows, parse them back and hash each parsed conversation.

    The digests match those of the input if no turn was lost, altered or trained on twice. Unlike
    formatting, hashing requires collecting an entire conversation into a single row.
    """

    def format_turn(turn: Column) -> Column:
        return concat(turn["role"], lit("\n"), turn["text"], lit("\n"))

    transcript = array_join(transform("new_turns", format_turn), "").alias("transcript")
    sorted_windows = sort_array(
        collect_list(struct("first_turn", transcript, "loss_text"))
    )
    return (
        parse_windows(format_windows(turns, **format_options))
        .groupBy("conv_id")
        .agg(
            F.sum(size("new_turns")).alias("n_turns"),
            sha2(array_join(sorted_windows["transcript"], ""), 256).alias(
                "turns_sha256"
            ),
            F.sum(length("loss_text")).alias("loss_chars"),
            sha2(array_join(sorted_windows["loss_text"], ""), 256).alias("loss_sha256"),
            F.sum(length("text")).alias("formatted_chars"),
            count("*").alias("n_windows"),
        )
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents whose three-word shingle sets have a Jaccard similarity of at least 0.9."""
    docs = read_table(spark, data_dir, "documents")
    return find_near_duplicate_groups(docs, shingle_words=3, threshold=0.9).drop(
        *DOC_KEY
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove all duplicate 200-byte substrings and report removal statistics per document."""
    removed_bytes = aggregate(
        "spans",
        lit(0).cast("long"),
        lambda acc, span: acc + span["stop"] - span["start"],
    )
    return remove_repeats(read_table(spark, data_dir, "documents"), length=200).select(
        "doc_id",
        "n_bytes",
        removed_bytes.alias("n_removed"),
        size("spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )

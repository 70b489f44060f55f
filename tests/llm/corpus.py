"""Helpers for building small test corpora. All texts are synthetic."""

import re

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.functions import create_map, lit

DOCUMENT_SCHEMA = pa.schema(
    {"doc_id": "int64", "text": "string", "lang": "string", "source": "string"}
)

# Column names the operators use internally, plus one that requires quoting.
CONFLICTING_COLUMNS = (
    "body key_id key_hash size serial document row file digest first node score start kept "
    "tie_break label task sequence _salt _lot _metadata a.b"
).split()


def table(spark, rows, schema, partitions=3):
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, schema)).repartition(
        partitions
    )


def documents(spark, rows, partitions=3):
    """Build a DataFrame from (doc_id, text[, lang[, source]]) rows, adding conflicting columns."""
    return with_conflicting_columns(table(spark, rows, DOCUMENT_SCHEMA, partitions))


def with_conflicting_columns(df):
    return df.withColumns(
        {name: create_map(lit(name), lit(1)) for name in CONFLICTING_COLUMNS}
    )


def stored(data_dir, table_name, *columns):
    arrow_table = pq.read_table(f"{data_dir}/{table_name}.parquet")
    return list(zip(*(arrow_table[column].to_pylist() for column in columns)))


def prose(rng, num_words, alphabet="abcdefghijklmnopqrstuvwxyz"):
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(2, 9))) for _ in range(num_words)
    )


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_edge_case_rows(rng):
    """Return rows covering nulls, empty and very long texts, duplicate ids and duplicate rows."""
    duplicate_text = prose(rng, 60)
    null_id_text = prose(rng, 60)
    return [
        (9001, None, "en", "web"),
        (9002, "", None, None),
        (9003, " \t\n", "en", "web"),
        (9004, prose(rng, 40_000), "en", "books"),
        (9005, duplicate_text, "en", "web"),
        (9005, duplicate_text, "en", "web"),
        (9005, prose(rng, 60), None, "web"),
        (None, null_id_text, "en", None),
        (None, null_id_text, "en", None),
        (None, None, None, None),
        (0, "Größe 📦 \x00 茶 x", "de", ""),
    ]

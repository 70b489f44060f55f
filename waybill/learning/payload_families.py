"""Cluster badly parsed payloads into families, each with a template for a new parsing rule.

Most words in a bad payload are uninformative: the same notes, items and depots occur in good ones.
A family is identified by its *discriminative words*, which are common in bad payloads and rare in
good ones, such as the name of an unknown carrier or the keywords of a device log. Each payload is
reduced to its sequence of *key tokens*: discriminative words, ids, codes, carriers and statuses.
Payloads with the same sequence form a family. The template keeps the text between two key tokens
if it is identical in all members, and uses a wildcard otherwise::

    <*><id><*>QUICKBOAT<*><status><*>
    heartbeat unit=<n> battery=<n> queue=<n>

Clustering uses only counting and grouping, with no pairwise comparison of payloads.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_distinct,
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    explode,
    length,
    lit,
    posexplode,
    regexp_extract_all,
    regexp_replace,
    sha2,
    sort_array,
    split,
    struct,
    substring,
    transform,
    when,
)

from waybill.functions.columns import (
    all_not_null,
    first_matching_label,
    with_columns_evaluated_once,
)
from waybill.functions.text import is_full_match, remove_nul_chars
from waybill.model import (
    CARRIERS,
    REQUIRED_FIELDS,
    RECORD_KEY,
    STATUSES,
    TRACKING_ID_PATTERN,
)
from waybill.operators.groups import lookup_join
from waybill.sources import dataset
from waybill.workspace import materialize

# Letters followed by a long number: a tracking id, possibly malformed.
_CODE_PATTERN = "[A-Za-z]++[0-9]{5,}"
_WORD_PATTERN = "|".join([TRACKING_ID_PATTERN, _CODE_PATTERN, *STATUSES, r"[\p{L}_]+"])
# Stored messages never contain NUL, so it is a safe delimiter for key tokens.
_SEPARATOR = "\x00"


def find_discriminative_words(
    events: DataFrame,
    min_support: float = 0.002,
    min_events: int = 5,
    min_lift: float = 20.0,
) -> DataFrame:
    """Return each ``word`` at least ``min_lift`` times as likely in bad payloads as in good ones.

    A word must occur in at least ``min_events`` bad payloads and a ``min_support`` fraction of them.
    """
    is_bad = ~all_not_null(REQUIRED_FIELDS)
    count_exprs = (count_if(is_bad).alias("bad"), count_if(~is_bad).alias("good"))
    num_bad, num_good = events.agg(*count_exprs).first()

    bad_support = col("bad") / max(num_bad, 1)
    good_support = col("good") / max(num_good, 1)
    return materialize(
        events.withColumn("word", _explode_distinct_words())
        .filter((length("word") > 1) & ~substring("word", -1, 1).between("0", "9"))
        .groupBy("word")
        .agg(*count_exprs)
        .filter((col("bad") >= min_events) & (bad_support >= min_support))
        .filter(bad_support >= min_lift * good_support)
        .select("word")
    )


def with_family(events: DataFrame, words: DataFrame) -> DataFrame:
    """Add ``family_id`` and ``pieces``, the payload split into alternating gaps and key tokens."""
    matches = lookup_join(
        events.select(*RECORD_KEY, _explode_distinct_words()),
        words,
        ["word"],
        RECORD_KEY,
        "inner",
    )
    words_by_record = matches.groupBy(*RECORD_KEY).agg(
        collect_list("word").alias("telling")
    )

    def normalize_token(token: Column) -> Column:
        placeholder = first_matching_label(
            {
                "<id>": is_full_match(token, TRACKING_ID_PATTERN),
                "<code>": is_full_match(token, _CODE_PATTERN),
                "<carrier>": token.isin(*CARRIERS),
                "<status>": token.isin(*STATUSES),
            }
        )
        key_token = coalesce(placeholder, when(array_contains("telling", token), token))
        gap = regexp_replace(
            regexp_replace(token, "[0-9]+", "<n>"), r"\p{Cc}+", "<control>"
        )
        return coalesce(concat(lit(_SEPARATOR), key_token, lit(_SEPARATOR)), gap)

    tokens = regexp_extract_all(
        remove_nul_chars("raw_message"), lit(rf"{_WORD_PATTERN}|[^\p{{L}}_]+"), 0
    )
    pieces = split(array_join(transform(tokens, normalize_token), ""), _SEPARATOR)
    key_tokens = F.filter("pieces", lambda _, index: index % 2 == 1)
    family_id = substring(sha2(array_join(key_tokens, _SEPARATOR), 256), 1, 16)
    joined = events.join(words_by_record, list(RECORD_KEY), "left")
    return with_columns_evaluated_once(joined, {"pieces": pieces}).withColumn(
        "family_id", family_id
    )


def _explode_distinct_words() -> Column:
    words = regexp_extract_all(remove_nul_chars("raw_message"), lit(_WORD_PATTERN), 0)
    return explode(array_distinct(words)).alias("word")


def summarize_payload_families(events: DataFrame) -> DataFrame:
    """Return one row per family of events missing a tracking id, a carrier or a status.

    ``without_<field>`` counts the members missing that field, which shows what rule is needed.
    """
    bad_events = events.filter(~all_not_null(REQUIRED_FIELDS))
    members = materialize(
        with_family(bad_events, find_discriminative_words(events)).select(
            "family_id", "pieces", "raw_message", *REQUIRED_FIELDS
        )
    )
    piece_or_wildcard = when(
        F.min("piece") == F.max("piece"), F.min("piece")
    ).otherwise("<*>")
    # All members have the same number of pieces, so the collected list is only one payload long.
    sorted_pieces = sort_array(collect_list(struct("index", "piece")))["piece"]
    templates = (
        members.select("family_id", posexplode("pieces").alias("index", "piece"))
        .groupBy("family_id", "index")
        .agg(piece_or_wildcard.alias("piece"))
        .groupBy("family_id")
        .agg(array_join(sorted_pieces, "").alias("template"))
    )
    families = members.groupBy("family_id").agg(
        count("*").alias("events"),
        *(
            count_if(col(name).isNull()).alias(f"without_{name}")
            for name in REQUIRED_FIELDS
        ),
        F.min("raw_message").alias("example"),
    )
    share = col("events") / members.agg(count("*")).scalar()
    return templates.join(families, "family_id").withColumn("share", share)


def cluster_unparsed_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster badly parsed events into families, each with a template and an example."""
    return summarize_payload_families(dataset.events(spark, data_dir))

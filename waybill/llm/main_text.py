"""Extract the main text of web pages by maximum subsequence segmentation.

Based on Pasternack and Roth, "Extracting Article Text from the Web with Maximum Subsequence
Segmentation" (2009). Words get positive scores and tags negative ones, and a single pass finds the
contiguous span with the highest sum. Weights are learned from labelled pages: each word kind
scores the fraction of its occurrences inside the main text, and each tag kind is penalised in
proportion to the fraction outside it.

Weights are learned both with and without ``<article>`` and ``<main>`` context, so pages with these
tags also serve as training data for pages without them. Extraction requires no shuffle.
"""

from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Mapping

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col, lit, nullif

from waybill.llm.markup import Token, extract_text_blocks, tokenize
from waybill.llm.rows import bounded_sample, body_col, text_col, limit_arrow_batch_size

BLOCK_SEPARATOR = "\n\n"

# Number of definite article words needed to offset one definite non-article tag. Boilerplate costs
# less because it is always excluded from the output and often appears in the middle of an article.
TAG_COST = 3.25
BOILERPLATE_COST = 0.25

# Prior probability that a token of each kind belongs to the main text.
PRIOR_SHARES = {
    "prose word": 0.9,
    "heading word": 0.8,
    "bare word": 0.5,
    "item word": 0.6,
    "link word": 0.1,
    "prose tag": 0.95,
    "inline tag": 0.95,
    "heading tag": 0.9,
    "item tag": 0.85,
    "link tag": 0.3,
    "container tag": 0.2,
    "furniture tag": 0.2,
}
_PRIOR_TOKENS = 4

Weights = Mapping[tuple[str, str], float]


def sample_weakly_labelled_pages(
    pages: DataFrame, html_column: str = "html", sample_pages: int = 2000
) -> DataFrame:
    """Sample up to ``sample_pages`` pages and label them with their article text.

    ``main_text`` holds the text inside ``<article>`` or ``<main>``, or null if there is none.
    """
    bodies = pages.select(text_col(html_column).alias("html"))
    sample = bounded_sample(
        bodies, lit(sample_pages / max(pages.count(), 1)), sample_pages
    )
    return sample.withColumn(
        "main_text", nullif(_apply_page_udf(_extract_marked_text, "html"), lit(""))
    )


def fit_weights(
    labelled_pages: DataFrame,
    html_column: str = "html",
    label_column: str = "main_text",
) -> Weights:
    """Learn a weight for each (zone, token kind) from pages labelled with their main text.

    Unlabelled rows are ignored. Combinations absent from the data keep their prior weight.
    """
    counts_df = (
        labelled_pages.select(
            body_col(html_column), col(label_column).cast("string").alias("label")
        )
        .mapInArrow(
            _count_tokens, "zone string, kind string, is_main boolean, tokens long"
        )
        .groupBy("zone", "kind", "is_main")
        .sum("tokens")
    )
    token_counts = Counter({tuple(row[:3]): row[3] for row in counts_df.collect()})
    weights = {}
    for kind, base_prior in PRIOR_SHARES.items():
        cost = BOILERPLATE_COST if kind == "furniture tag" else TAG_COST
        priors = {
            "unmarked": base_prior,
            "inside": 1 - (1 - base_prior) / 20,
            "outside": base_prior / 20,
        }
        for zone, prior in priors.items():
            main_count = token_counts[zone, kind, True]
            other_count = token_counts[zone, kind, False]
            posterior = (main_count + _PRIOR_TOKENS * prior) / (
                main_count + other_count + _PRIOR_TOKENS
            )
            weights[zone, kind] = (
                posterior if kind.endswith("word") else cost * (posterior - 1)
            )
    return weights


def main_text(weights: Weights, html_column: str = "html") -> Column:
    """Return the text blocks overlapping the page's highest-scoring span, joined by blank lines.

    Character references are decoded, and whitespace and ``<br>`` within a block collapse to one
    space. Boilerplate inside the span, such as an ad between paragraphs, is excluded. Pages that
    are null, empty or have no words yield an empty string, and malformed HTML is parsed on a
    best-effort basis. Ties go to the earliest span.
    """
    return _apply_page_udf(
        lambda tokens: _extract_main_text(tokens, weights), html_column
    )


def find_max_subarray(scores: Iterable[float]) -> tuple[int, int]:
    """Return the half-open range with the highest sum; empty if no score is positive."""
    best_sum, best_span = 0.0, (0, 0)
    running_sum, start = 0.0, 0
    for index, score in enumerate(scores):
        running_sum += score
        if running_sum <= 0:
            running_sum, start = 0.0, index + 1
        elif running_sum > best_sum:
            best_sum = running_sum
            best_span = (start, index + 1)
    return best_span


def _extract_main_text(tokens: list[Token], weights: Weights) -> str:
    start, stop = find_max_subarray(
        weights[zone, token.kind] * _token_size(token)
        for token, zone in zip(tokens, _assign_zones(tokens))
    )
    if start == stop:
        return ""
    first_block = tokens[start].block
    last_block = tokens[stop - 1].block
    blocks = extract_text_blocks(tokens)
    return BLOCK_SEPARATOR.join(
        text for block, text in blocks.items() if first_block <= block <= last_block
    )


def _extract_marked_text(tokens: list[Token]) -> str:
    article_tokens = [
        token for token, zone in zip(tokens, _assign_zones(tokens)) if zone == "inside"
    ]
    return BLOCK_SEPARATOR.join(extract_text_blocks(article_tokens).values())


def _count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = Counter()
    for batch in batches:
        for body, label in zip(batch["body"], batch["label"].to_pylist()):
            if label is None:
                continue
            tokens = _tokenize_page(body)
            label_texts = {
                " ".join(text.split()) for text in label.split(BLOCK_SEPARATOR)
            }
            main_blocks = {
                block
                for block, text in extract_text_blocks(tokens).items()
                if text in label_texts
            }
            first_block = min(main_blocks, default=0)
            last_block = max(main_blocks, default=-1)
            for token, zone in zip(tokens, _assign_zones(tokens)):
                is_main = (
                    token.block in main_blocks
                    if token.text
                    else first_block <= token.block <= last_block
                )
                for zone_key in {zone, "unmarked"}:
                    counts[zone_key, token.kind, is_main] += _token_size(token)
    if counts:
        columns = [*map(list, zip(*counts)), list(counts.values())]
        yield pa.record_batch(columns, ["zone", "kind", "is_main", "tokens"])


def _assign_zones(tokens: list[Token]) -> list[str]:
    """Label each token as inside or outside ``<article>``, falling back to ``<main>``.

    If neither element contains text, every token is labelled ``unmarked``.
    """
    markers = {
        token.marker for token in tokens if token.text and not token.text.isspace()
    }
    for marker in ("article", "main"):
        if marker in markers:
            return [
                "inside" if token.marker == marker else "outside" for token in tokens
            ]
    return ["unmarked"] * len(tokens)


def _token_size(token: Token) -> int:
    return 1 if token.text is None else len(token.text.split())


def _tokenize_page(body: pa.Scalar) -> list[Token]:
    return tokenize(body.as_py().decode(errors="replace"))


def _apply_page_udf(
    extractor: Callable[[list[Token]], str], html_column: str
) -> Column:
    @arrow_udf("string")
    def extract_page_text(bodies: pa.Array) -> pa.Array:
        return pa.array(
            (extractor(_tokenize_page(body)) for body in bodies),
            pa.string(),
            size=len(bodies),
        )

    limit_arrow_batch_size(SparkSession.active())
    return extract_page_text(body_col(html_column))

"""Language identification with a small byte-level convolutional network.

Kernels of several widths are convolved over a window of bytes. Their activations are max-pooled,
and a softmax layer converts them to probabilities. The network is trained on a bounded sample of
the labelled rows. Inference covers every byte of every text, in batches of fixed-size windows.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    greatest,
    length,
    lit,
    pmod,
    struct,
    substring,
    when,
)

from waybill.llm.arrays import flatten_bytes, concat_ranges
from waybill.llm.rows import bounded_sample, body_col, text_col, limit_arrow_batch_size
from waybill.operators.groups import lookup_join
from waybill.workspace import materialize

UNDETERMINED = "und"
LETTER_PATTERN = r"\p{L}"

WINDOW_SIZE = 128
KERNEL_WIDTHS = (2, 3, 5)
NUM_FILTERS = 16

# An extra symbol, following the 256 byte values, pads both ends of a text.
_PAD_SYMBOL = 256
_STRIDE = WINDOW_SIZE - max(KERNEL_WIDTHS) + 1
_BATCH_WINDOWS = 64
_MIN_CROP_LENGTH = 8


@dataclass(frozen=True)
class ByteNetwork:
    """Weights of the byte-level CNN. Each filter bank is indexed by (offset, symbol, filter)."""

    languages: list[str]
    banks: list[np.ndarray]
    dense: np.ndarray
    bias: np.ndarray

    @classmethod
    def untrained(cls, languages: list[str], rng: np.random.Generator) -> "ByteNetwork":
        """Create a network initialised with small random weights."""

        def init_weights(*shape: int) -> np.ndarray:
            return rng.normal(0, 0.1, shape).astype(np.float32)

        banks = [
            init_weights(width, _PAD_SYMBOL + 1, NUM_FILTERS) for width in KERNEL_WIDTHS
        ]
        num_classes = len(languages)
        return cls(
            languages,
            banks,
            init_weights(NUM_FILTERS * len(KERNEL_WIDTHS), num_classes),
            init_weights(num_classes),
        )

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        """Return one row of language probabilities for each column of ``windows``."""
        return self._softmax(
            np.hstack([_convolve(bank, windows).max(0) for bank in self.banks])
        )

    def gradients(self, windows: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
        """Return mean cross-entropy gradients for each bank, the dense layer and the bias."""
        batch_indices = np.arange(len(labels))
        feature_maps = [_convolve(bank, windows) for bank in self.banks]
        pooled = np.hstack([feature_map.max(0) for feature_map in feature_maps])
        logit_grad = self._softmax(pooled)
        logit_grad[batch_indices, labels] -= 1
        logit_grad /= len(labels)

        bank_grads = [np.zeros_like(bank) for bank in self.banks]
        pooled_grads = np.hsplit(logit_grad @ self.dense.T, len(self.banks))
        for bank_grad, feature_map, pooled_grad in zip(
            bank_grads, feature_maps, pooled_grads
        ):
            max_positions = feature_map.argmax(0)
            for offset, offset_grad in enumerate(bank_grad):
                symbols = windows[max_positions + offset, batch_indices[:, None]]
                np.add.at(offset_grad, (symbols, np.arange(NUM_FILTERS)), pooled_grad)
        return [*bank_grads, pooled.T @ logit_grad, logit_grad.sum(0)]

    def read(self, texts: pa.Array) -> np.ndarray:
        """Return each text's probabilities: the mean over its windows, weighted by byte count."""
        data, offsets = flatten_bytes(texts)
        window_counts = -(-np.diff(offsets) // _STRIDE)
        text_indices = np.repeat(np.arange(len(texts)), window_counts)
        starts = offsets[text_indices] + concat_ranges(0, window_counts) * _STRIDE - 1
        weighted_sums = np.zeros((len(texts), len(self.languages)))
        for batch_start in range(0, len(text_indices), _BATCH_WINDOWS):
            batch = slice(batch_start, batch_start + _BATCH_WINDOWS)
            batch_text_indices = text_indices[batch]
            windows = _extract_windows(
                data,
                starts[batch],
                offsets[batch_text_indices],
                offsets[batch_text_indices + 1],
            )
            byte_counts = (windows != _PAD_SYMBOL).sum(0)
            np.add.at(
                weighted_sums,
                batch_text_indices,
                self.probabilities(windows) * byte_counts[:, None],
            )
        return weighted_sums / np.maximum(weighted_sums.sum(1, keepdims=True), 1e-9)

    def _softmax(self, pooled: np.ndarray) -> np.ndarray:
        logits = pooled @ self.dense + self.bias
        exp_logits = np.exp(logits - logits.max(1, keepdims=True))
        return exp_logits / exp_logits.sum(1, keepdims=True)


def _extract_windows(
    data: np.ndarray, starts: np.ndarray, low: np.ndarray, high: np.ndarray
) -> np.ndarray:
    """Return one column of symbols per start offset, padded outside its ``[low, high)`` range."""
    positions = starts + np.arange(WINDOW_SIZE)[:, None]
    in_bounds = (positions >= low) & (positions < high)
    return np.where(in_bounds, data.take(positions, mode="clip"), np.intp(_PAD_SYMBOL))


def _convolve(bank: np.ndarray, windows: np.ndarray) -> np.ndarray:
    """Return activations indexed by (position, window, filter).

    The inputs are one-hot bytes, so each product reduces to a table lookup.
    """
    num_positions = WINDOW_SIZE - len(bank) + 1
    activations = bank[0].take(windows[:num_positions], axis=0)
    for offset in range(1, len(bank)):
        activations += bank[offset].take(
            windows[offset : offset + num_positions], axis=0
        )
    return activations


def fit_network(
    labelled_docs: DataFrame,
    text_column: str = "text",
    label_column: str = "lang",
    sample_rows: int = 8000,
    sample_chars: int = 1024,
    steps: int = 1500,
    seed: int = 0,
) -> ByteNetwork:
    """Train a network on at most ``sample_rows`` excerpts, balanced across languages.

    Each excerpt has up to ``sample_chars`` characters and may come from anywhere in its text. Rows
    with no label or no letters are ignored. If no rows remain, the network has no languages.
    """
    examples = labelled_docs.select(
        col(label_column).cast("string").alias("label"),
        text_col(text_column).alias("text"),
    ).filter(col("label").isNotNull())
    label_counts = materialize(examples.groupBy("label").count())
    num_labels = label_counts.count()
    start = pmod(F.hash("text"), greatest(length("text") - sample_chars + 1, lit(1)))
    excerpts = examples.select(
        "label", substring("text", start + 1, sample_chars).alias("text")
    )
    sample_fraction = lit(sample_rows / max(num_labels, 1)) / col("count")
    excerpts_with_counts = lookup_join(
        excerpts, label_counts, ["label"], ["text"], "inner", num_labels
    )
    sample = (
        bounded_sample(excerpts_with_counts, sample_fraction, sample_rows)
        .filter(col("text").rlike(LETTER_PATTERN))
        .select("label", body_col("text"))
    )
    return _train(sorted(sample.collect()), steps, np.random.default_rng(seed))


def _train(
    sample: list[tuple[str, bytes]], steps: int, rng: np.random.Generator
) -> ByteNetwork:
    """Train with Adam on random crops. Crop lengths vary so the model also handles short texts."""
    languages, labels = np.unique([label for label, _ in sample], return_inverse=True)
    network = ByteNetwork.untrained(languages.tolist(), rng)
    if len(languages) < 2:
        return network

    data, offsets = flatten_bytes(pa.array([body for _, body in sample], pa.binary()))
    params = [*network.banks, network.dense, network.bias]
    first_moments, second_moments = (
        [np.zeros_like(param) for param in params] for _ in range(2)
    )
    for step in range(1, steps + 1):
        batch_indices = rng.integers(len(sample), size=_BATCH_WINDOWS)
        low = offsets[batch_indices]
        high = offsets[batch_indices + 1]
        lengths = np.minimum(
            rng.integers(_MIN_CROP_LENGTH, 1.5 * WINDOW_SIZE, len(batch_indices)),
            high - low,
        )
        starts = rng.integers(low, high - lengths + 1)
        windows = _extract_windows(data, starts - 1, low, starts + lengths)
        learning_rate = (
            0.02 * (1 - step / (steps + 1)) * (1 - 0.999**step) ** 0.5 / (1 - 0.9**step)
        )
        grads = network.gradients(windows, labels[batch_indices])
        for param, grad, first_moment, second_moment in zip(
            params, grads, first_moments, second_moments
        ):
            first_moment += 0.1 * (grad - first_moment)
            second_moment += 0.001 * (grad**2 - second_moment)
            param -= learning_rate * first_moment / (np.sqrt(second_moment) + 1e-8)
    return network


def predict_language(network: ByteNetwork, text_column: str = "text") -> Column:
    """Return a struct of the most likely ``lang`` and its ``score``, using the untruncated text.

    Texts that are null or have no letters get ``und`` with score 0, as do all texts if the network
    has no languages. Ties go to the language whose name sorts first.
    """
    undetermined = struct(lit(UNDETERMINED).alias("lang"), lit(0.0).alias("score"))
    if not network.languages:
        return undetermined

    @arrow_udf("lang string, score double")
    def predict(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        languages = pa.array(network.languages)
        for texts in batches:
            probabilities = network.read(texts)
            fields = [
                languages.take(probabilities.argmax(1)),
                pa.array(probabilities.max(1)),
            ]
            yield pa.StructArray.from_arrays(fields, ["lang", "score"])

    limit_arrow_batch_size(SparkSession.active())
    has_letter = text_col(text_column).rlike(LETTER_PATTERN)
    return when(has_letter, predict(body_col(text_column))).otherwise(undetermined)


def filter_by_language_score(
    docs: DataFrame,
    network: ByteNetwork,
    min_score: float = 0.5,
    text_column: str = "text",
) -> DataFrame:
    """Keep rows whose predicted language scores at least ``min_score``, which must be positive.

    A network with no languages cannot score texts, so only those without letters are dropped.
    """
    if not network.languages:
        return docs.filter(text_col(text_column).rlike(LETTER_PATTERN))
    return docs.filter(predict_language(network, text_column)["score"] >= min_score)

"""Linear models over tokens such as ``carrier=DHL``.

Training rows have ``tokens`` and a ``label``; rows to be scored have ``tokens``. Feature hashing
maps every token, however rare, to one of a fixed number of weights. A model therefore has the same
size at any data volume, needs no vocabulary, and gives negligible weight to unseen values.

``prior_spread`` is the expected effect size of a single token. It sets an L2 penalty that prevents
overfitting to rare tokens on small training sets and weakens as the training set grows.
"""

from collections.abc import Sequence

from pyspark.ml import Estimator
from pyspark.ml.classification import LogisticRegression, NaiveBayes
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    get,
    lit,
    lower,
    regexp_extract_all,
)

from waybill.functions.columns import ColumnOrName, as_column
from waybill.workspace import cached

NUM_FEATURES = 1 << 17

# Convergence tolerance: stop when an iteration's relative loss improvement falls below this.
_TOLERANCE = 1e-4


def category_tokens(**features: ColumnOrName) -> Column:
    """Build one ``name=value`` token per feature; null is treated as its own category."""
    return array(
        *(
            concat_ws("=", lit(n), as_column(v).cast("string"))
            for n, v in features.items()
        )
    )


def word_tokens(column: str) -> Column:
    """Tokenize a text column into lowercase words; null yields an empty array."""
    return regexp_extract_all(lower(coalesce(column, lit(""))), lit(r"\p{L}+"), 0)


def with_predicted_class(
    train_df: DataFrame, df: DataFrame, classes: Sequence[str]
) -> DataFrame:
    """Fit naive Bayes; add the predicted class (``likeliest``) and its ``probability``."""
    labels = sorted(
        label for (label,) in train_df.select("label").distinct().take(len(classes))
    )
    if not labels:
        fallback = {"likeliest": lit(classes[0]), "probability": lit(1 / len(classes))}
        return df.withColumns(fallback)
    encoded_df = train_df.withColumn(
        "label", array_position(lit(labels), col("label")) - 1
    )
    scored_df = _fit_and_score(NaiveBayes(smoothing=0.01), encoded_df, df)
    return scored_df.select(
        *df.columns,
        get(lit(labels), col("prediction").cast("int")).alias("likeliest"),
        array_max(vector_to_array(col("probability"))).alias("probability"),
    )


def with_probability(
    train_df: DataFrame, df: DataFrame, prior_spread: float
) -> DataFrame:
    """Fit a logistic regression; add the ``probability`` that a row's label is true."""
    num_rows, num_positives = train_df.agg(count("*"), count_if("label")).first()
    if num_positives in (0, num_rows):
        return df.withColumn("probability", lit((num_positives + 1) / (num_rows + 2)))
    regression = LogisticRegression(
        regParam=1 / (num_rows * prior_spread**2), standardization=False, tol=_TOLERANCE
    )
    encoded_df = train_df.withColumn("label", col("label").cast("double"))
    scored_df = _fit_and_score(regression, encoded_df, df)
    probability = vector_to_array(col("probability"))[1]
    return scored_df.select(*df.columns, probability.alias("probability"))


def with_estimate(train_df: DataFrame, df: DataFrame, prior_spread: float) -> DataFrame:
    """Fit a ridge regression; add an ``estimate`` of the label, or 0 with no training data."""
    num_rows, min_label, max_label = train_df.agg(
        count("*"), F.min("label"), F.max("label")
    ).first()
    if min_label == max_label:
        return df.withColumn("estimate", lit(min_label or 0.0))
    regression = LinearRegression(
        solver="l-bfgs",
        regParam=1 / (num_rows * prior_spread**2),
        standardization=False,
        tol=_TOLERANCE,
    )
    scored_df = _fit_and_score(regression, train_df, df)
    return scored_df.select(*df.columns, col("prediction").alias("estimate"))


def _fit_and_score(
    estimator: Estimator, train_df: DataFrame, df: DataFrame
) -> DataFrame:
    hasher = HashingTF(
        inputCol="tokens", outputCol="features", numFeatures=NUM_FEATURES, binary=True
    )
    with cached(hasher.transform(train_df).select("features", "label")) as examples:
        model = estimator.fit(examples)
    return model.transform(hasher.transform(df))

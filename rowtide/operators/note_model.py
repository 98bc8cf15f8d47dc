"""A classifier for free-text PII, such as names, that regular expressions cannot detect."""

from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, SQLTransformer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rowtide.sources.literals import create_local_df
from rowtide.sources.scratch import materialize

NUM_HASH_FEATURES = 1 << 16
SCORE_DIGITS = 4

# Extract tokens, word shapes, and bigrams of both. Shapes (Xx for a capitalized word, 0 for a
# digit) let the model generalize to unseen names and numbers.
TERMS_SQL = r"""
WITH texts AS (
    SELECT *, regexp_replace(note, '\\p{N}', '0') AS _text, '\\p{L}+|0+|[^\\p{L}0\\s]' AS _word
    FROM __THIS__
), words AS (
    SELECT *, regexp_extract_all(lower(_text), _word, 0) AS _plain,
           regexp_extract_all(
               regexp_replace(regexp_replace(_text, '\\p{Ll}+', 'x'), '\\p{Lu}+', 'X'), _word, 0
           ) AS _shapes
    FROM texts
)
SELECT * EXCEPT (_text, _word, _plain, _shapes),
       concat(_plain, _shapes, flatten(transform(_plain, (w, i) -> array(
           concat_ws(' ', w, get(_plain, i + 1)),
           concat_ws(' ', w, get(_shapes, i + 1)),
           concat_ws(' ', get(_shapes, i), get(_shapes, i + 1)))))) AS terms
FROM words
"""


def train(examples_df: DataFrame) -> PipelineModel:
    """Fit a classifier on the text column ``note`` and the boolean column ``label``.

    Duplicate examples are aggregated into one weighted row. A pseudo-example with weight 0.5 is added
    per class, so training also works with few labels, a single class or no data.
    """
    weighted_df = examples_df.groupBy(
        "note", F.col("label").cast("double").alias("label")
    ).agg(F.count(F.lit(1)).cast("double").alias("weight"))
    prior_df = create_local_df(
        examples_df.sparkSession,
        [("", 0.0, 0.5), ("", 1.0, 0.5)],
        "note string, label double, weight double",
    )
    stages = [
        SQLTransformer(statement=TERMS_SQL),
        HashingTF(
            inputCol="terms",
            outputCol="features",
            numFeatures=NUM_HASH_FEATURES,
            binary=True,
        ),
        LogisticRegression(
            weightCol="weight", regParam=0.01, maxIter=15, family="binomial"
        ),
    ]
    return Pipeline(stages=stages).fit(materialize(weighted_df.unionByName(prior_df)))


def score(model: PipelineModel, notes_df: DataFrame) -> DataFrame:
    """Add ``score``, the predicted probability that ``note`` contains PII."""
    probability = F.round(vector_to_array(F.col("probability"))[1], SCORE_DIGITS)
    return model.transform(notes_df).select(
        *notes_df.columns, probability.alias("score")
    )


@dataclass(frozen=True)
class EvaluationMetrics:
    """Binary classification metrics. A metric is None when it is undefined for the given data."""

    labelled: int
    area_under_roc: float | None
    precision: float | None
    recall: float | None


def evaluate(scored_df: DataFrame, threshold: float) -> EvaluationMetrics:
    """Evaluate ``score`` against ``label``. Scores are rounded to four decimals, so ranking them is cheap."""
    label = F.col("label")
    is_flagged = F.col("score") >= threshold
    positives, negatives = F.col("yes"), F.col("no")
    per_score_df = scored_df.groupBy("score").agg(
        F.count_if(label).cast("double").alias("yes"),
        F.count_if(~label).cast("double").alias("no"),
    )
    negatives_below = F.sum(negatives).over(Window.orderBy("score")) - negatives / 2
    true_positives = F.sum(F.when(is_flagged, positives).otherwise(0))
    metrics_df = per_score_df.withColumn("outranked", negatives_below).agg(
        F.coalesce(F.sum(positives + negatives), F.lit(0)).cast("long"),
        F.try_divide(
            F.sum(positives * F.col("outranked")), F.sum(positives) * F.sum(negatives)
        ),
        F.try_divide(true_positives, F.sum(F.when(is_flagged, positives + negatives))),
        F.try_divide(true_positives, F.sum(positives)),
    )
    return EvaluationMetrics(*metrics_df.first())

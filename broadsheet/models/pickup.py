"""Predict the probability that another outlet picks up a headline within a day of its first appearance."""

from __future__ import annotations

import logging
from datetime import timedelta

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    date_diff,
    lit,
    log2,
    size,
    when,
)

from broadsheet.functions.text import TREND_WORD_FILTER, fold_case
from broadsheet.functions.times import (
    local_date,
    hour_of_day,
    to_micros,
    micros_between,
    parse_iso,
)
from broadsheet.operators.ranking import first_per_key, top_k
from broadsheet.sources.articles import with_fetch_day, read_articles, with_outlet
from broadsheet.storage.models import save_model
from broadsheet.storage.scratch import materialize, scratch_folder

log = logging.getLogger(__name__)

PICKUP_WINDOW = timedelta(hours=24)
TEST_DAYS = 7

# Precision of the Gaussian prior on each coefficient: one feature rarely shifts the log odds by more than 0.2.
_PRIOR_PRECISION = 25.0


def first_appearances(
    articles: DataFrame, window: timedelta = PICKUP_WINDOW
) -> DataFrame:
    """Return each lowercased ``headline`` with its earliest article's features (``traits``) and a ``picked_up`` label."""
    order_by = ["fetched_ts", "channel", "seq"]
    occurrences = with_outlet(with_fetch_day(articles.filter(col("title") != "")))
    occurrences = occurrences.select(
        fold_case("title").alias("headline"), "outlet", "published_at", *order_by
    )
    first_two_outlets = top_k(
        first_per_key(occurrences, ["headline", "outlet"], order_by),
        ["headline"],
        order_by,
        2,
        "place",
    )
    pickup_ts = F.max(when(col("place") == 2, col("fetched_ts"))).alias("followed")
    earliest_articles = first_per_key(
        first_two_outlets, ["headline"], order_by, pickup_ts
    )

    age_minutes = micros_between(
        parse_iso(col("published_at")), "fetched_ts"
    ) / to_micros(timedelta(minutes=1))
    feature_cols = {
        "outlet": col("outlet"),
        "channel": col("channel"),
        "hour": hour_of_day("fetched_ts"),
        "length": size("words"),
        "age": ceil(log2(age_minutes)),
    }
    features = concat(
        array(
            *(
                concat_ws("=", lit(f"_{name}"), value)
                for name, value in feature_cols.items()
            )
        ),
        "words",
    )
    return earliest_articles.withColumn(
        "words", TREND_WORD_FILTER.word_set("headline")
    ).select(
        "headline",
        col("fetched_ts").alias("first_seen"),
        coalesce(
            micros_between("fetched_ts", "followed") <= to_micros(window), lit(False)
        ).alias("picked_up"),
        features.alias("traits"),
    )


def with_split(headlines: DataFrame) -> DataFrame:
    """Add ``split``: ``test`` for headlines first seen in the last seven UTC days of data, otherwise ``train``."""
    last_day = headlines.agg(F.max(local_date("first_seen"))).first()[0]
    is_recent = date_diff(lit(last_day), local_date("first_seen")) < TEST_DAYS
    return headlines.withColumn("split", when(is_recent, "test").otherwise("train"))


def fit_pickup(train: DataFrame) -> PipelineModel | None:
    """Fit logistic regression on the hashed ``first_appearances`` features. Return None unless both classes occur."""
    examples = train.select("traits", col("picked_up").cast("double").alias("label"))
    num_examples, num_positives = examples.agg(count("*"), F.sum("label")).first()
    if not num_examples or num_positives in (0, num_examples):
        return None
    stages = [
        HashingTF(inputCol="traits", outputCol="features", binary=True),
        LogisticRegression(
            regParam=_PRIOR_PRECISION / num_examples,
            standardization=False,
            maxIter=30,
            tol=1e-5,
        ),
    ]
    return Pipeline(stages=stages).fit(examples)


def score_pickup(headlines: DataFrame, model: PipelineModel | None) -> DataFrame:
    """Add the predicted pickup probability as ``score``, defaulting to 0.5 if there is no model."""
    if model is None:
        return headlines.withColumn("score", lit(0.5))
    score = vector_to_array(col("probability"))[1]
    return model.transform(headlines).select(*headlines.columns, score.alias("score"))


def evaluate_auc(scored: DataFrame) -> float:
    """Return the area under the ROC curve on the test split."""
    test = scored.filter(col("split") == "test").select(
        "score", col("picked_up").cast("double").alias("label")
    )
    return BinaryClassificationEvaluator(rawPredictionCol="score").evaluate(test)


def train_and_score(articles: DataFrame, model_folder: str) -> DataFrame:
    """Fit a model on the older headlines, save it, log its AUC on the last week and score all headlines."""
    headlines = with_split(materialize(first_appearances(articles)))
    model = fit_pickup(headlines.filter(col("split") == "train"))
    scored = score_pickup(headlines, model)
    if model is not None:
        save_model(articles.sparkSession, model, model_folder)
        log.info(
            "area under the ROC curve on test headlines: %.3f", evaluate_auc(scored)
        )
    return scored.select("headline", "first_seen", "split", "picked_up", "score")


def headline_pickup_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict from a headline's first article whether another outlet will run it within a day."""
    return train_and_score(
        read_articles(spark, data_dir), scratch_folder(spark, "pickup-model")
    )

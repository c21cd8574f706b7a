"""A headline classifier trained on site sections, covering the many headlines the keyword rules miss."""

from __future__ import annotations

import logging

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, StringIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import (
    array_max,
    avg,
    col,
    get,
    lit,
    md5,
    nullif,
    regexp_extract_all,
    substring,
    when,
)

from broadsheet.functions.categories import GENERAL, TITLE_RULES, URL_RULES, categorise
from broadsheet.functions.text import fold_case
from broadsheet.operators.rows import with_column_evaluated_once
from broadsheet.sources.articles import read_articles
from broadsheet.storage.models import save_model
from broadsheet.storage.scratch import materialize, scratch_folder

log = logging.getLogger(__name__)

# Hold out headlines whose MD5 starts with one of these digits (3 in 16), so duplicates land in the same split.
_TEST_DIGITS = ("0", "1", "2")

# Tuned on a subset of the training data. It is small because it is added to every feature hash bucket.
_SMOOTHING = 0.01


def label_articles(articles: DataFrame) -> DataFrame:
    """Filter to articles with a title, and add a URL-derived ``label`` and a ``split``.

    The split is ``train`` or ``test``, or ``unlabelled`` if the URL matches no category.
    """
    labelled = with_column_evaluated_once(
        articles.filter(col("title") != ""), "label", categorise("url", URL_RULES)
    )
    is_test = substring(md5(fold_case("title")), 1, 1).isin(*_TEST_DIGITS)
    split = (
        when(col("label") == GENERAL, "unlabelled")
        .when(is_test, "test")
        .otherwise("train")
    )
    return labelled.withColumns(
        {"label": nullif("label", lit(GENERAL)), "split": split}
    )


def _with_tokens(articles: DataFrame) -> DataFrame:
    """Add ``tokens``: alphanumeric runs of any length, plus an empty token so every title has at least one."""
    return articles.withColumn(
        "tokens", regexp_extract_all(fold_case("title"), lit(r"[\p{L}\p{N}]+|\z"), 0)
    )


def fit_classifier(labelled: DataFrame) -> PipelineModel | None:
    """Fit Naive Bayes on the train split, deduplicated by headline and label. Return None if the split is empty."""
    train = labelled.filter(col("split") == "train").select(
        fold_case("title").alias("title"), "label"
    )
    examples = materialize(_with_tokens(train.distinct()).drop("title"))
    if examples.isEmpty():
        return None
    stages = [
        StringIndexer(
            inputCol="label", outputCol="class", stringOrderType="alphabetAsc"
        ),
        HashingTF(inputCol="tokens", outputCol="features", binary=True),
        NaiveBayes(labelCol="class", smoothing=_SMOOTHING),
    ]
    return Pipeline(stages=stages).fit(examples)


def classify(articles: DataFrame, model: PipelineModel | None) -> DataFrame:
    """Add the ``predicted`` category, based only on the title, and its probability as ``confidence``."""
    if model is None:
        return articles.withColumns(
            {"predicted": lit(None).cast("string"), "confidence": lit(0.0)}
        )
    indexer, *prediction_stages = model.stages
    return (
        PipelineModel(prediction_stages)
        .transform(_with_tokens(articles))
        .select(
            *articles.columns,
            get(lit(indexer.labels), col("prediction").cast("int")).alias("predicted"),
            array_max(vector_to_array(col("probability"))).alias("confidence"),
        )
    )


def evaluate_accuracy(classified: DataFrame) -> Row:
    """Return the test accuracy of the ``model`` and the ``keyword_rules`` against the URL-derived labels."""
    predictions = {
        "model": col("predicted"),
        "keyword_rules": categorise("title", TITLE_RULES),
    }
    accuracies = (
        avg((prediction == col("label")).cast("int")).alias(name)
        for name, prediction in predictions.items()
    )
    return classified.filter(col("split") == "test").agg(*accuracies).first()


def train_and_classify(articles: DataFrame, model_folder: str) -> DataFrame:
    """Fit and save a classifier, log its accuracy and return predictions for every article with a title."""
    labelled = label_articles(articles.select("channel", "seq", "title", "url"))
    model = fit_classifier(labelled)
    classified = classify(labelled, model)
    if model is not None:
        save_model(articles.sparkSession, model, model_folder)
        log.info("test accuracy: %s", evaluate_accuracy(classified).asDict())
    return classified.drop("title", "url")


def headline_category_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a classifier on the sections in article URLs and predict a category for every archived headline."""
    return train_and_classify(
        read_articles(spark, data_dir), scratch_folder(spark, "category-model")
    )

"""Predicting a product's main category from its name and description with Spark ML.

Word presence over the cleaned name and description, narrowed to the most informative words by a
chi-squared test and weighted by IDF, feeds a multinomial naive Bayes model. Training and scoring
run on executors in a few passes, with no per-row Python.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, IDF, IndexToString, RegexTokenizer, StringIndexer, UnivariateFeatureSelector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.ml.functions import vector_to_array

from shelfline.functions import clean_text
from shelfline.spec import UNCATEGORIZED


def product_text(df: DataFrame) -> DataFrame:
    return df.withColumn("text", F.concat_ws(" ", clean_text("name"), clean_text("description")))


def train_category_model(
    labelled: DataFrame, features: int = 1 << 16, chance: float = 0.01, smoothing: float = 1.0
) -> PipelineModel:
    """Fit label index, tokenizer, word presence, chi-squared word selection, IDF and naive Bayes.

    Descriptions hold many words shared by every category; the chi-squared selection keeps all words
    that tell categories apart, however many those are: at most about ``chance`` of them do so by accident.
    """
    selector = (
        UnivariateFeatureSelector(featuresCol="tf", outputCol="selected", labelCol="label", selectionMode="fdr")
        .setFeatureType("categorical")
        .setLabelType("categorical")
        .setSelectionThreshold(chance)
    )
    pipeline = Pipeline(
        stages=[
            StringIndexer(inputCol="main_category", outputCol="label", handleInvalid="skip"),
            RegexTokenizer(inputCol="text", outputCol="tokens", pattern=r"[^\p{L}\p{N}]+", minTokenLength=2),
            HashingTF(inputCol="tokens", outputCol="tf", numFeatures=features, binary=True),
            selector,
            IDF(inputCol="selected", outputCol="features", minDocFreq=2),
            NaiveBayes(featuresCol="features", labelCol="label", smoothing=smoothing, modelType="multinomial"),
        ]
    )
    # Fitting makes one pass per stage (labels, word selection, IDF, class counts): keep the input.
    rows = product_text(labelled).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return pipeline.fit(rows)
    finally:
        rows.unpersist()


def predict_categories(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """Adds ``predicted_main_category`` and ``confidence`` (the winning class probability).

    The label index is only needed for training; scoring runs the text stages and the classifier.
    """
    labels = model.stages[0].labels
    scored = PipelineModel(stages=model.stages[1:]).transform(product_text(rows))
    to_label = IndexToString(inputCol="prediction", outputCol="predicted_main_category", labels=labels)
    return to_label.transform(scored).withColumn("confidence", F.array_max(vector_to_array("probability")))


def labelled_products(products: DataFrame) -> DataFrame:
    """Products with a real main category (not the NULL fill)."""
    return products.where(F.col("main_category").isNotNull() & (F.col("main_category") != UNCATEGORIZED)).select(
        "id", "name", "description", "main_category"
    )

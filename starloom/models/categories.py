"""Product category classification."""

from datetime import date

from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, IndexToString, RegexTokenizer, StringIndexer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, isnotnull, lit

from starloom.functions.calendar import midnight_literal
from starloom.models import DEFAULT_CUTOFF
from starloom.sources.tables import D_PRODUCT
from starloom.sources.warehouse import Warehouse

# Feature hashing fixes the number of weights per category, regardless of vocabulary size.
WORD_BUCKETS = 1 << 14
# Most buckets are empty, so the default smoothing of 1 would dominate the counts from a small catalogue.
SMOOTHING = 0.02


def predict_product_type(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    cutoff: date = DEFAULT_CUTOFF,
) -> DataFrame:
    """Predict a category for products that were loaded on or after the cutoff or have no category.

    A naive Bayes classifier is trained on the words in the remaining products' names and descriptions.
    """
    products = Warehouse(spark, input_dir, output_dir).read(D_PRODUCT)
    products = products.withColumn(
        "text", concat_ws(" ", "product_name", "product_description")
    )
    tokenizer = RegexTokenizer(
        inputCol="text", outputCol="words", pattern=r"[\p{L}\p{M}\p{N}]+", gaps=False
    )
    hasher = HashingTF(
        inputCol="words", outputCol="features", numFeatures=WORD_BUCKETS, binary=True
    )
    products = hasher.transform(tokenizer.transform(products))

    is_training = isnotnull("product_type") & (
        col("load_dttm") < midnight_literal(cutoff)
    )
    training_df = products.where(is_training)
    scoring_df = products.where(~is_training)
    if training_df.isEmpty():
        return scoring_df.select(
            "product_id",
            "product_type",
            lit(None).cast("string").alias("predicted_type"),
        )

    indexer = StringIndexer(
        inputCol="product_type", outputCol="label", stringOrderType="alphabetAsc"
    ).fit(training_df)
    classifier = NaiveBayes(smoothing=SMOOTHING).fit(indexer.transform(training_df))
    decoder = IndexToString(
        inputCol="prediction", outputCol="predicted_type", labels=indexer.labels
    )
    return decoder.transform(classifier.transform(scoring_df)).select(
        "product_id", "product_type", "predicted_type"
    )

"""Suggest categories from product names using multinomial naive Bayes over hashed tokens."""

from pyspark.ml import Pipeline
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, IndexToString, StringIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbridge.functions.text import is_blank

# The model has one weight per category and hash bucket, so its size does not depend on the number of products.
# It takes 128 KiB per category.
WORD_BUCKETS = 2**14

# Most buckets are empty for any given category, so add-one smoothing would outweigh the observed token counts.
SMOOTHING = 0.05


def _with_words(products: DataFrame) -> DataFrame:
    """Tokenize the name into ``words``, with an extra token for the first word, which is usually the product type."""
    words = F.regexp_extract_all(F.lower("name"), F.lit(r"\p{L}{2,}"), 0)
    return products.withColumn("words", words).withColumn(
        "words",
        F.expr(
            "concat(words, transform(slice(words, 1, 1), word -> concat('first:', word)))"
        ),
    )


def suggest_categories(product_details: DataFrame, held_out: Column) -> DataFrame:
    """Predict a category and confidence for each named product that is uncategorized or held out.

    The model is trained on the remaining named products. Held-out products keep their category as
    ``known_category_id``, so the result can also be used to evaluate the predictions.
    """
    tokenized = _with_words(product_details.filter(~is_blank("name")))
    inference_df = tokenized.filter(F.isnull("category_id") | held_out).selectExpr(
        "sku", "category_id AS known_category_id", "words"
    )
    labelled = tokenized.filter(F.isnotnull("category_id") & ~held_out)
    training_df = labelled.selectExpr("string(category_id) AS category", "words")
    if training_df.isEmpty():
        return inference_df.selectExpr(
            "sku",
            "known_category_id",
            "bigint(NULL) AS suggested_category_id",
            "double(NULL) AS confidence",
        )
    indexer = StringIndexer(inputCol="category", outputCol="label").fit(training_df)
    (categories,) = indexer.labelsArray
    hashing_tf = HashingTF(
        inputCol="words", outputCol="features", numFeatures=WORD_BUCKETS, binary=True
    )
    model = Pipeline(stages=[hashing_tf, NaiveBayes(smoothing=SMOOTHING)]).fit(
        indexer.transform(training_df)
    )
    label_converter = IndexToString(
        inputCol="prediction", outputCol="suggestion", labels=categories
    )
    return label_converter.transform(model.transform(inference_df)).select(
        "sku",
        "known_category_id",
        F.col("suggestion").cast("BIGINT").alias("suggested_category_id"),
        F.array_max(vector_to_array(F.col("probability"))).alias("confidence"),
    )

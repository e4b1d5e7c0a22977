"""Item category classification from titles."""

from pyspark.ml import Pipeline
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, IndexToString, StringIndexer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    col,
    concat_ws,
    get,
    lit,
    lower,
    min_by,
    regexp_extract_all,
    struct,
    when,
)

from orderloom.sources.scratch import materialize
from orderloom.sources.tables import open_warehouse, read_feed


def classify_item_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the predicted category and the most frequent feed category for each title in the feed.

    Uses Naive Bayes on title tokens, trained only on the catalog. Predicts an empty string if the catalog is empty.
    """
    warehouse = open_warehouse(spark, data_dir)
    category = col("item_category")
    row_count = col("count")
    titles = (
        read_feed(spark, data_dir)
        .dropna(subset="item_title")
        .groupBy("item_title", category)
        .count()
        .groupBy("item_title")
        .agg(
            F.sum(when(category.isNull(), row_count).otherwise(0)).alias(
                "uncategorized_rows"
            ),
            min_by(
                category, when(category.isNotNull(), struct(-row_count, category))
            ).alias("feed_category"),
        )
        .join(
            warehouse.items.select(
                "item_title", lit(True).alias("in_catalog")
            ).distinct(),
            "item_title",
            "left",
        )
        .fillna({"in_catalog": False})
    )
    catalog = warehouse.items.join(warehouse.categories, "item_category_id")
    train_df = materialize(
        catalog.select(category, _terms("item_title").alias("terms"))
    )
    return _with_prediction(titles, train_df).select(
        "item_title",
        "in_catalog",
        "uncategorized_rows",
        "feed_category",
        "predicted_category",
    )


def _terms(title_col: str) -> Column:
    """Tokenize a title into lowercase words. The first word, usually the product type, gets an extra prefixed token."""
    words = regexp_extract_all(lower(title_col), lit(r"[\p{L}\p{M}]+"), 0)
    return array_append(words, concat_ws("", lit("^"), get(words, 0)))


def _with_prediction(titles: DataFrame, train_df: DataFrame) -> DataFrame:
    if train_df.isEmpty():
        return titles.withColumn("predicted_category", lit(""))
    indexer = StringIndexer(
        inputCol="item_category", outputCol="label", stringOrderType="alphabetAsc"
    ).fit(train_df)
    stages = [
        HashingTF(
            inputCol="terms", outputCol="features", numFeatures=1 << 16, binary=True
        ),
        NaiveBayes(smoothing=0.05),
        IndexToString(
            inputCol="prediction", outputCol="predicted_category", labels=indexer.labels
        ),
    ]
    model = Pipeline(stages=stages).fit(indexer.transform(train_df))
    return model.transform(titles.withColumn("terms", _terms("item_title")))

"""Predict a product's category from its title."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_union,
    coalesce,
    col,
    explode,
    floor,
    isnull,
    lit,
    log,
    mode,
    regexp_extract_all,
    struct,
    upper,
    when,
)

from basketline.operators.joins import lookup_join
from basketline.sources.scratch import checkpoint

# Tokens are words for alphabetic scripts and overlapping character bigrams for Chinese, which has no spaces.
_WORD_PATTERN = r"[\p{L}&&[^\p{IsHan}]]+"
_HAN_BIGRAM_PATTERN = r"(?=(\p{IsHan}{1,2}))"

# Store votes as integer thousandths so that totals don't depend on summation order.
_VOTE_SCALE = 1000


def tokenize_title(title: Column) -> Column:
    """Return the distinct tokens of the full title, ignoring case, digits and punctuation."""
    upper_title = upper(title)
    words = regexp_extract_all(upper_title, lit(_WORD_PATTERN), 0)
    return array_union(
        words, regexp_extract_all(upper_title, lit(_HAN_BIGRAM_PATTERN), 1)
    )


def compute_token_votes(train_df: DataFrame) -> DataFrame:
    """Compute each token's vote weight per category: P(category | token) times the log of its lift.

    Tokens common to all categories, such as some brands and adjectives, have no lift and are dropped,
    which keeps the table sparse. This table is the entire model and has no vocabulary limit.
    """
    priors = (
        train_df.groupBy("category_id")
        .count()
        .withColumn("prior", col("count") / train_df.count())
    )
    posterior = col("count") / (F.sum("count").over(Window.partitionBy("token")) + 1)
    vote = floor(_VOTE_SCALE * col("share") * log(col("share") / col("prior")))
    posteriors = (
        train_df.select(
            "category_id", explode(tokenize_title(col("name"))).alias("token")
        )
        .groupBy("token", "category_id")
        .count()
        .withColumn("share", posterior)
    )
    return (
        lookup_join(posteriors, priors.drop("count"), ["category_id"])
        .select("token", "category_id", vote.alias("vote"))
        .filter(col("vote") > 0)
    )


def classify(products: DataFrame, train_df: DataFrame) -> DataFrame:
    """Add ``predicted_category_id``, falling back to the most frequent category if a title has no known tokens."""
    most_frequent_category = train_df.agg(
        mode("category_id", deterministic=True)
    ).scalar()
    tokens = products.select(
        "product_id", explode(tokenize_title(col("name"))).alias("token")
    )
    predictions = (
        lookup_join(tokens, checkpoint(compute_token_votes(train_df)), ["token"])
        .groupBy("product_id", "category_id")
        .agg(F.sum("vote").alias("votes"))
        .groupBy("product_id")
        .agg(
            F.max(struct("votes", "category_id"))["category_id"].alias(
                "predicted_category_id"
            )
        )
    )
    return products.join(predictions, "product_id", "left").withColumn(
        "predicted_category_id",
        coalesce("predicted_category_id", most_frequent_category),
    )


def classify_with_holdout(catalog: DataFrame, holdout_every: int = 5) -> DataFrame:
    """Classify all products with a title, holding out IDs divisible by ``holdout_every`` to evaluate accuracy."""
    data_role = (
        when(isnull("category_id"), "unlabelled")
        .when(col("product_id") % holdout_every == 0, "holdout")
        .otherwise("train")
    )
    titled_products = catalog.dropna(subset=["name"]).withColumn("data_role", data_role)
    return classify(
        titled_products, titled_products.filter(col("data_role") == "train")
    ).select("product_id", "data_role", "category_id", "predicted_category_id")

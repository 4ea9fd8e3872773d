"""Product category prediction using naive Bayes over the words in the product name."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retailflow.operators.joins import materialise_lookup, prepare_for_skew_join
from retailflow.runtime import durable, repartition_for_parallelism

SMOOTHING = 0.5
AFFIX_LENGTH = 4


def predict_categories(examples: DataFrame, products: DataFrame) -> DataFrame:
    """Add predicted_category to `products`, training on (product_name, category) examples.

    The model is a table with one row per co-occurring feature (`clue`) and category, applied with
    a join. A name is scored only against categories that share a feature with it. Names with no
    known features fall back to the most frequent category.
    """
    examples = durable(examples)
    products = durable(products)
    counts = durable(_extract_features(examples).groupBy("clue", "category").count())
    vocabulary_size = counts.select("clue").distinct().count()
    priors = examples.groupBy("category").agg(F.log(F.count("*")).alias("prior"))
    most_frequent = priors.orderBy(F.desc("prior"), "category").first()

    unseen_log_prob = F.log(
        SMOOTHING / (F.sum("count") + SMOOTHING * vocabulary_size)
    ).alias("unseen")
    category_stats = (
        counts.groupBy("category").agg(unseen_log_prob).join(priors, "category")
    )
    model = counts.join(prepare_for_skew_join(category_stats), "category").select(
        "clue",
        "category",
        "prior",
        "unseen",
        F.log1p(F.col("count") / SMOOTHING).alias("gain"),
    )
    names = repartition_for_parallelism(products.select("product_name"), "product_name")
    matched_features = _extract_features(names).join(materialise_lookup(model), "clue")
    known_feature_counts = matched_features.groupBy("product_name").agg(
        F.count_distinct("clue").alias("known")
    )
    best_category = "min(struct(-(prior + known * unseen + gain), category)).category AS predicted_category"
    predictions = (
        matched_features.groupBy("product_name", "category", "prior", "unseen")
        .agg(F.round(F.sum("gain"), 9).alias("gain"))
        .join(known_feature_counts, "product_name")
        .groupBy("product_name")
        .agg(F.expr(best_category))
    )
    fallback = F.lit(most_frequent.category if most_frequent else None)
    return products.join(predictions, "product_name", "left").withColumn(
        "predicted_category", F.coalesce("predicted_category", fallback)
    )


def _extract_features(names: DataFrame) -> DataFrame:
    """Explode each name into its distinct words, word prefixes and word suffixes.

    Affixes add tolerance to typos, which rarely affect both ends of a word.
    """
    words = F.regexp_extract_all(F.lower("product_name"), F.lit(r"[\p{L}\p{N}]+"), 0)
    length, dash = F.lit(AFFIX_LENGTH), F.lit("-")
    prefixes = F.transform(words, lambda word: F.concat(F.left(word, length), dash))
    suffixes = F.transform(words, lambda word: F.concat(dash, F.right(word, length)))
    return names.withColumn(
        "clue", F.explode(F.array_distinct(F.concat(words, prefixes, suffixes)))
    )

"""Predict a product's category from its text."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillstone.functions.text import normalize_text
from tillstone.learning.holdout import HOLD_OUT_EVERY, is_holdout
from tillstone.operators.relational import (
    with_columns,
    join_summary,
    scalar_aggregate,
    aggregate_by,
)
from tillstone.sources.scratch import materialize
from tillstone.sources.shop import Shop

# Added to each word's product count to down-weight words seen only once or twice.
SMOOTHING = 3
# Weight of a title word relative to a description word.
TITLE_WEIGHT = 2


def category_imputation(
    spark: SparkSession,
    data_dir: str,
    hold_out_every: int | None = HOLD_OUT_EVERY,
    min_clue_share: float = 0.2,
) -> DataFrame:
    """Predict a category for every unlabelled product, and for a labelled test set.

    Uses a noisy-OR model: each title or description word is independent evidence, with
    P(category | word) estimated in training. Predicts the top-scoring category, or the most frequent
    one if no words match. The model is a table, so it grows with vocabulary and categories.

    A word supports a category only if at least ``min_clue_share`` of its products are in it, which
    filters out uninformative words. With 0, every word supports every category it was seen in.
    """
    products = with_columns(
        Shop(spark, data_dir).products, label=normalize_text("category")
    )
    is_training = (
        f"label IS NOT NULL AND NOT {is_holdout('product_id', hold_out_every)}"
    )
    training = products.filter(is_training)
    targets = products.filter(f"NOT ({is_training})")

    word_label_counts = aggregate_by(
        _words(training, "label"), "word", "label", uses="count(*)"
    )
    word_counts = aggregate_by(word_label_counts, "word", total="sum(uses)")
    word_probs = with_columns(
        join_summary(word_label_counts, word_counts, ["word"]),
        share=f"uses / (total + {SMOOTHING})",
    )
    word_probs = materialize(
        word_probs.filter(f"share >= {min_clue_share}").select("word", "label", "share")
    )

    # Sum as fixed-point integers so that the prediction does not depend on row order.
    evidence = "sum(bigint(-1e9 * weight * log1p(-share))) / 1e9"
    matches = _words(targets, "product_id").join(word_probs, "word")
    scores = aggregate_by(matches, "product_id", "label", evidence=evidence)
    predictions = aggregate_by(
        scores, "product_id", best="max(struct(evidence, label))", all="sum(evidence)"
    )
    label_counts = aggregate_by(training, "label", products="count(*)")
    majority_label = scalar_aggregate(
        label_counts, "min_by(label, struct(-products, label))"
    )
    targets = targets.withColumn("commonest", majority_label)
    return targets.join(predictions, "product_id", "left").selectExpr(
        "product_id",
        "label AS known_category",
        "coalesce(best.label, commonest) AS predicted_category",
        "coalesce(-expm1(-best.evidence) * best.evidence / all, 0) AS confidence",
    )


def _words(products: DataFrame, keep_col: str) -> DataFrame:
    """Tokenize each product into distinct lowercase words with their ``weight``."""

    def with_weight(words: str, weight: int) -> str:
        return f"transform({words}, word -> struct(word AS word, {weight} AS weight))"

    tokenize_sql = r"array_distinct(regexp_extract_all(lower(upper(nvl({0}, ''))), r'\p{{L}}+', 0)) AS {0}"
    tokenized = products.selectExpr(
        keep_col, tokenize_sql.format("title"), tokenize_sql.format("description")
    )
    words = (
        with_weight("title", TITLE_WEIGHT),
        with_weight("array_except(description, title)", 1),
    )
    return tokenized.selectExpr(keep_col, f"inline(concat({', '.join(words)}))")

"""Models of customer behaviour."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from tillstone.learning.holdout import HOLD_OUT_EVERY, is_holdout
from tillstone.operators.relational import with_columns, scalar_aggregate, aggregate_by
from tillstone.reports.customers import (
    compute_rfm_metrics,
    get_dated_carts,
    filter_known_users,
)
from tillstone.sources.scratch import materialize_with_metrics
from tillstone.sources.shop import Shop

RFM_FEATURES = (
    "double(recency_days)",
    "ln(number_of_carts)",
    "ln(1 + greatest(discounted_revenue, 0))",
)

# K-means can hit a poor local optimum. Restart while the unexplained variance ratio exceeds this.
ACCEPTED_SPREAD = 0.3
MAX_STARTS = 5

REPEAT_WINDOW_DAYS = 90

# Customer features as of the cutoff date; ``age`` is the number of days from a cart to the cutoff.
REPEAT_FEATURES = (
    "ln(count(age))",
    "ln(1 + count_if(age < 90))",
    "ln(1 + count_if(age < 30))",
    "min(age) / 100",
    "ln(1 + min(age))",
    "ln(1 + max(age))",
    "ln(count(age) / (30 + max(age)))",
    "ln(1 + count(age) * min(age) / (30 + max(age)))",
)


def customer_segments(
    spark: SparkSession, data_dir: str, segments: int = 5
) -> DataFrame:
    """Cluster purchasing customers by k-means on standardised recency, frequency and spend."""
    rfm, customer_count = compute_rfm_metrics(Shop(spark, data_dir))
    if customer_count == 0:
        return with_columns(rfm, segment="0")
    stats_sql = "array(avg({0}), IF(min({0}) < max({0}), stddev_pop({0}), 0))"
    feature_stats = rfm.selectExpr(*map(stats_sql.format, RFM_FEATURES)).first()
    scaled = [
        f"({feature} - ({mean}D)) / {stddev}D" if stddev else "0D"
        for feature, (mean, stddev) in zip(RFM_FEATURES, feature_stats, strict=True)
    ]
    features = rfm.withColumn(
        "features", array_to_vector(expr(f"array({', '.join(scaled)})"))
    )
    total_sum_squares = customer_count * sum(stddev > 0 for _, stddev in feature_stats)

    models = []
    for seed in range(MAX_STARTS):
        kmeans = KMeans(
            k=segments, seed=seed, maxIter=100, tol=0.02, predictionCol="segment"
        )
        models.append(kmeans.fit(features))
        if models[-1].summary.trainingCost <= ACCEPTED_SPREAD * total_sum_squares:
            break
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return best_model.transform(features).drop("features")


def repeat_purchase_score(
    spark: SparkSession, data_dir: str, hold_out_every: int | None = HOLD_OUT_EVERY
) -> DataFrame:
    """Estimate each customer's 90-day repeat purchase probability with logistic regression.

    Features are computed as of a cutoff 90 days before the latest cart, and labels come from
    purchases after it. Customers in the test set are excluded from training.
    """
    shop = Shop(spark, data_dir)
    carts = get_dated_carts(shop)
    last_carts = filter_known_users(
        aggregate_by(carts, "user_id", last="max(load_date)"), shop
    )
    cutoff = scalar_aggregate(last_carts, f"date_sub(max(last), {REPEAT_WINDOW_DAYS})")
    carts_with_age = with_columns(
        carts.withColumn("cutoff", cutoff),
        age="IF(load_date <= cutoff, datediff(cutoff, load_date), NULL)",
    )
    customers = aggregate_by(
        carts_with_age,
        "user_id",
        is_test=is_holdout("user_id", hold_out_every),
        bought_again="count(age) < count(*)",
        earlier_carts="count(age)",
        signals=f"array({', '.join(REPEAT_FEATURES)})",
    )
    customers, metrics = materialize_with_metrics(
        filter_known_users(customers.filter("earlier_carts > 0"), shop),
        trained="count_if(NOT is_test)",
        returned="count_if(NOT is_test AND bought_again)",
    )
    probability = f"{(metrics['returned'] + 1) / (metrics['trained'] + 2)}D"
    if 0 < metrics["returned"] < metrics["trained"]:
        training = with_columns(
            customers.filter("NOT is_test"), label="double(bought_again)"
        )
        training = training.withColumn("features", array_to_vector(col("signals")))
        # With so few features, IRLS needs far fewer passes than a gradient-based solver.
        estimator = GeneralizedLinearRegression(
            family="binomial", regParam=0.01, tol=1e-3
        )
        model = estimator.fit(training)
        terms = [
            f"({weight}D) * signals[{i}]" for i, weight in enumerate(model.coefficients)
        ]
        probability = f"1 / (1 + exp(-({model.intercept}D + {' + '.join(terms)})))"
    return customers.selectExpr(
        "user_id", "is_test", "bought_again", f"{probability} AS probability"
    )

"""Predict which tracks are about to drop out of a country's weekly chart."""

import functools
import logging
import math
from collections.abc import Sequence
from datetime import date

from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, exp, expr

from chartmill.learning import features
from chartmill.learning.features import Backtest, LinearScore
from chartmill.session import materialize

log = logging.getLogger(__name__)

_POSITION_COLUMNS = ("country", "track_id", "chart_date", "rank", "exited")
_FEATURES = features.TREND_FEATURES + features.RISK_FEATURES


def _fit_exit_model(feature_names: Sequence[str], train_df: DataFrame) -> LinearScore:
    """Fit a logistic regression, falling back to the smoothed exit rate if either class has too few examples."""
    positive_count, negative_count = train_df.selectExpr(
        "count_if(label = 1)", "count_if(label = 0)"
    ).first()
    if min(positive_count, negative_count) <= len(feature_names):
        return LinearScore(
            math.log((positive_count + 0.5) / (negative_count + 0.5)), {}
        )
    estimator = GeneralizedLinearRegression(family="binomial", regParam=1e-4, tol=1e-2)
    return LinearScore.fit(estimator, train_df, feature_names)


def _exit_probability(model: LinearScore) -> Column:
    return 1 / (1 + exp(-model.column()))


def _evaluate_predictions(predictions: DataFrame) -> DataFrame:
    """Compute ROC AUC and calibration metrics from a probability histogram with at most 10,001 bins."""
    histogram = (
        predictions.where("exited IS NOT NULL")
        .groupBy(expr("round(exit_probability, 4) AS score"))
        .agg(
            expr("double(count_if(exited)) AS exits"),
            expr("double(count_if(NOT exited)) AS stays"),
        )
    )
    negatives_below = F.sum("stays").over(Window.orderBy("score")) - col("stays") / 2
    return histogram.withColumn("outranked", negatives_below).selectExpr(
        "try_divide(sum(exits * outranked), sum(exits) * sum(stays)) AS area_under_roc",
        "sum(score * (exits + stays)) / sum(exits + stays) AS mean_probability",
        "sum(exits) / sum(exits + stays) AS exit_share",
    )


def predict_exits(charts: DataFrame, train_until: date) -> Backtest:
    """Train on outcomes known by ``train_until`` and predict exit probabilities for positions from that date on."""
    positions = materialize(
        features.position_features(charts).select(
            *_POSITION_COLUMNS, "chart_no", "next_chart_date", *_FEATURES
        )
    )
    # Exclude each country's first chart from training, because every track in it looks like a debut.
    labeled_df = positions.where(col("next_chart_date") <= train_until).where(
        "chart_no > 1"
    )
    train_df = labeled_df.selectExpr(
        "chart_date", "double(exited) AS label", *_FEATURES
    )
    fit_fns = [
        functools.partial(_fit_exit_model, names)
        for names in (_FEATURES, features.RISK_FEATURES, features.TREND_FEATURES)
    ]
    model = features.best_fit(
        fit_fns,
        lambda candidate: (_exit_probability(candidate) - col("label")) ** 2,
        train_df,
        train_until,
    )
    predictions = positions.where(col("chart_date") >= train_until).select(
        *_POSITION_COLUMNS, _exit_probability(model).alias("exit_probability")
    )
    backtest = Backtest(
        model, predictions, _evaluate_predictions(predictions).first().asDict()
    )
    log.info("chart exits from %s: %s", train_until, backtest.quality)
    return backtest

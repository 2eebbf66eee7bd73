"""Forecast weekly mentions of the top technologies with damped-trend exponential smoothing."""

from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagtide.operators.tags import (
    TREND_SIZE,
    with_publish_day,
    explode_tags,
    popular_tags,
)
from tagtide.sources.scratch import materialize_with_metrics

# Parameter grid for the ensemble: smoothing factors for the level (alpha) and the trend (beta).
LEVEL_RATES = (0.15, 0.3, 0.5, 0.75, 1.0)
SLOPE_RATES = (0.0, 0.1, 0.3)
DAMPING = 0.9
ERROR_DECAY = 0.9
WEIGHT_EXPONENT = 8

_FIRST_MONDAY = 4  # in days since the Unix epoch


def forecast_weekly_counts(
    corpus: DataFrame, n: int = TREND_SIZE, horizon: int = 4
) -> DataFrame:
    """Return ``(tag, week, actual, forecast, baseline)`` for the ``n`` most frequent tags.

    The corpus's latest week is treated as incomplete, so the forecast starts there and uses all
    earlier weeks. The preceding ``horizon`` weeks are backtested using only the history before
    them. ``baseline`` is the naive forecast: the last count before each forecast origin.
    """
    week = F.floor((F.unix_date("day") - _FIRST_MONDAY) / 7).alias("week")
    counts = explode_tags(with_publish_day(corpus), "day").groupBy("tag", week).count()
    counts, metrics = materialize_with_metrics(
        counts, first=F.min("week"), last=F.max("week")
    )
    first_week = metrics["first"] or 0
    last_week = metrics["last"] or 0
    top_tags = popular_tags(counts.groupBy("tag").agg(F.sum("count").alias("count")), n)

    def forecast_tag(group: pa.Table) -> pa.Table:
        actuals = dict(zip(group["week"].to_pylist(), group["count"].to_pylist()))
        predictions = []
        for origin in (last_week - horizon, last_week):
            history = np.array(
                [actuals.get(week, 0) for week in range(first_week, origin)], float
            )
            for week, value in enumerate(extrapolate(history, horizon), origin):
                predictions.append(
                    (week, actuals.get(week, 0), value, actuals.get(origin - 1, 0))
                )
        tags = [group["tag"][0].as_py()] * len(predictions)
        return pa.table(
            [tags, *zip(*predictions)],
            ["tag", "week", "actual", "forecast", "baseline"],
        )

    schema = "tag STRING, week BIGINT, actual BIGINT, forecast DOUBLE, baseline BIGINT"
    series = counts.join(F.broadcast(top_tags), "tag", "left_semi").groupBy("tag")
    return series.applyInArrow(forecast_tag, schema).withColumns(
        {
            "actual": F.when(F.col("week") < last_week, F.col("actual")),
            "week": F.date_from_unix_date(
                (7 * F.col("week") + _FIRST_MONDAY).cast("int")
            ),
        }
    )


def extrapolate(history: np.ndarray, horizon: int) -> np.ndarray:
    """Forecast the next ``horizon`` values of a count series, clipped at 0.

    Fits an ensemble of damped-trend models and weights their forecasts by recent one-step-ahead
    accuracy. The result is averaged with the last observed count, which slightly increases the
    mean error but greatly reduces the largest errors.
    """
    if not len(history):
        return np.zeros(horizon)
    alpha, beta = np.array(list(product(LEVEL_RATES, SLOPE_RATES))).T
    level = np.full(len(alpha), history[0])
    trend = 0 * alpha
    error = 0 * alpha
    for value in history[1:]:
        trend *= DAMPING
        residual = value - level - trend
        level += trend + alpha * residual
        trend += alpha * beta * residual
        error = ERROR_DECAY * error + abs(residual)
    weights = ((error.min() + 1e-9) / (error + 1e-9)) ** WEIGHT_EXPONENT
    damped_steps = np.cumsum(DAMPING ** np.arange(1, horizon + 1))
    ensemble_forecast = (
        (level + damped_steps[:, None] * trend) @ weights / weights.sum()
    )
    return np.maximum((ensemble_forecast + history[-1]) / 2, 0)

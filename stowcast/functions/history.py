"""Lag and rolling-window features, shared by training and scoring."""

import operator
from collections.abc import Callable
from functools import cache, reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from stowcast.functions.cells import finite_or_null
from stowcast.settings import FeatureSettings


def history_feature_names(settings: FeatureSettings) -> list[str]:
    """Return the feature names produced by :func:`build_history_features`, in order."""
    return [
        *(f"lag_{lag}" for lag in settings.safe_lags),
        *(f"rolling_mean_{size}" for size in dict.fromkeys(settings.windows)),
        f"lag_diff_{settings.horizon}",
        f"lag_pct_change_{settings.horizon}",
    ]


def build_history_features(
    get_lag: Callable[[int], Column], settings: FeatureSettings
) -> dict[str, Column]:
    """Build lag, rolling mean and change features from ``get_lag(k)``, the value k rows back.

    No lag shorter than the forecast horizon is used, which prevents data leakage. A feature is
    null if any of its inputs is null.
    """
    get_lag = cache(get_lag)

    def rolling_mean(size: int) -> Column:
        window_lags = reversed(range(settings.horizon, settings.horizon + size))
        return reduce(operator.add, map(get_lag, window_lags)) / size

    lags = [get_lag(lag) for lag in settings.safe_lags]
    means = [rolling_mean(size) for size in dict.fromkeys(settings.windows)]
    diff = lags[0] - lags[1]
    pct_change = finite_or_null(F.try_divide(diff, lags[1]))
    return dict(
        zip(
            history_feature_names(settings),
            [*lags, *means, diff, pct_change],
            strict=True,
        )
    )

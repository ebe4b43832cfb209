"""The distributed least-squares fit equals a direct fit on collected rows."""

from __future__ import annotations

import numpy as np

from gridspark.operators.features import CALENDAR_DOMAINS, NUMERIC_FEATURES
from gridspark.plans import forecasting as fc
from tests.conftest import data_dir


def test_linear_forecast_matches_direct_least_squares(spark):
    base = data_dir("sf0.01")
    training = fc.training_features(spark, base).toPandas()
    linear = fc.linear_forecast(spark, base).toPandas()
    folds = fc.walk_forward_folds(spark, base).toPandas()
    checked = 0
    for _, f in folds[folds.test_rows > 0].iterrows():
        import pandas as pd

        zone = training[training.price_area == f.price_area]
        start, end = pd.Timestamp(f.test_start), pd.Timestamp(f.test_end)
        train = zone[(zone.ts < start) & zone.target_price.notna()]
        test = zone[(zone.ts >= start) & (zone.ts < end)]
        if train.empty:
            continue
        means = train[NUMERIC_FEATURES].astype(float).mean()

        def design(d):
            x = d[NUMERIC_FEATURES].astype(float).fillna(means).to_numpy()
            hot = [np.stack([(d[n] == v).astype(float) for v in vals], 1) for n, vals in CALENDAR_DOMAINS.items()]
            return np.hstack([x] + hot)

        x, y = design(train), train.target_price.to_numpy()
        beta, *_ = np.linalg.lstsq(x - x.mean(0), y - y.mean(), rcond=None)
        expected = y.mean() + (design(test) - x.mean(0)) @ beta
        got = linear[(linear.price_area == f.price_area) & (linear.fold == f.fold)].set_index("ts").linear
        assert np.allclose(got.reindex(test.ts).to_numpy(), expected, atol=1e-8)
        checked += 1
    assert checked > 0

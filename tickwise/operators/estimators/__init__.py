"""Classifiers of the buy/sell label and the AR(1)-error regression.

Every estimator has ``fit(train) -> model`` and ``model.transform(df)`` adding a
``prediction`` column (0.0 or 1.0). Training frames carry the feature columns,
a ``features`` vector and ``label``.
"""

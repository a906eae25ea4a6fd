"""Forecasting models. Fitting returns a DataFrame with one row per ticker, and prediction joins against it.

An argument named ``split`` is the output of :func:`tickerframe.operators.samples.chronological_split` on a
panel without missing closes. A ticker that cannot be fitted is reported through ``status`` and never fails the job.
"""

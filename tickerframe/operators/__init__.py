"""Operators from DataFrame to DataFrame, which handle all tickers at once.

Raw deliveries may repeat a day any number of times. :mod:`tickerframe.operators.versions` reduces them
to a *panel*, with one row per ticker and date, or to *predictions*, with one row per ticker, model and
date. The operators that take arguments of those names rely on these keys being unique.
"""

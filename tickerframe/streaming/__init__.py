"""Structured Streaming jobs that incrementally update stored results as files, bars and forecasts arrive.

Corrections can arrive arbitrarily late, so no watermark is used to drop data. Results do not depend on
input order, batch size or restarts.
"""

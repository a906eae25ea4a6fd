"""End-to-end jobs composed from the operators and models.

A job that takes an ``output`` directory writes each of its results there as a
:class:`~tickerframe.sources.stored_table.StoredTable`, so it can be rerun after an interruption.
"""

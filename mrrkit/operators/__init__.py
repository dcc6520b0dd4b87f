"""Metric operators: pure functions from DataFrames to DataFrames.

Conventions: ``customers`` may hold exact duplicate rows (they are collapsed
per ``customer_id``); ``revenue`` is month-normalised unless a docstring says
otherwise.  Nothing here collects rows to the driver.
"""

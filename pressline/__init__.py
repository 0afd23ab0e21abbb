"""Spark analytics for a newspaper group's print, advertising and digital data.

The package turns raw exports (monthly print sales, advertising lines,
quarterly readiness surveys and a digital pilot) into prepared tables and
reports. Every report is a function from DataFrames to a DataFrame built from
built-in Spark expressions, so Catalyst plans the whole job and no row passes
through Python.
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming", "jobs"]

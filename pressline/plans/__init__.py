"""Reports and preparation steps as functions from DataFrames to a DataFrame.

None of them triggers an action; the caller decides when and where to run.
"""

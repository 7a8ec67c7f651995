"""Table builders: dimensions, facts, lookup tables, staging and analytics.

Each builder is a pure function from DataFrames to a DataFrame, so callers can
compose them, reuse a parsed input, and let Catalyst plan the whole job.
"""

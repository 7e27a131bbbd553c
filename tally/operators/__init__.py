"""Relational operators over DataFrames. None of them collects a table to the driver."""

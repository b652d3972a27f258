"""Relational operators on the behaviour log: DataFrames in, DataFrames out."""

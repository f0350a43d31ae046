"""Readers that load source files and landing tables into DataFrames."""

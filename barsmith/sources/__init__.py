"""Readers that parse source files and tables into typed DataFrames."""

"""Readers that turn landed tables into typed, cleaned DataFrames."""

"""Transformations for a survey database, as functions from DataFrames to DataFrames."""

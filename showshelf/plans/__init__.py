"""Catalogue transformations that take and return DataFrames without writing any tables."""

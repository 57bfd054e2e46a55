"""Whole jobs over a folder of banking tables."""

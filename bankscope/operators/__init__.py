"""Analyses, derivations, integrity checks, approximate statistics and models."""

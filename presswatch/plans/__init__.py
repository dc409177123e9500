"""Whole jobs composed from the operators, with optional saved stages."""

"""Discover functional dependencies in a flat table and decompose it into third normal form."""

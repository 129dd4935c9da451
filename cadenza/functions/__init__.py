"""Reusable Column expressions, the page tokenising helper, ranking helpers and storage locations."""

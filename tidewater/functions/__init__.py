"""Reusable column expressions and DataFrame helpers."""

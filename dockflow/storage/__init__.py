"""Atomic output commits and shared scratch storage for intermediate results."""

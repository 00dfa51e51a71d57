"""Delay statistics and carrier comparisons by route."""

"""Leaderboards, per-airport rankings and their serving tables."""

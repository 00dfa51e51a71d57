"""Statistical models of flight delays.

Each model is fitted on aggregated flight data, so the flights are scanned only once regardless of
how many iterations the solver needs.
"""

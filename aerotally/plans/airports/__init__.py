"""Traffic and punctuality by airport."""

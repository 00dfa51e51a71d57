"""Graph analysis of the route network."""

"""Multi-leg trips: itineraries, stopovers, tours and connections."""

"""Read the fleet's exports and persist results to a store."""

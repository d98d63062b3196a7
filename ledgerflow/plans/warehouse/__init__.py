"""Jobs over several of the warehouse's tables."""

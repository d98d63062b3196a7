"""Web logs: first arrivals, visitor and path estimates over the recorded stream."""

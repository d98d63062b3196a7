"""Online retail: Latin-1 CSV loads, country sales and top products."""

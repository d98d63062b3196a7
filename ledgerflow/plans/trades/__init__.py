"""Stock-trade tables: validated publishing, analytics, checks, mutations and transfers."""

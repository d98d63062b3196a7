"""Taxi trips: monthly loads, format conversion, database and staged loads, quality and analytics."""

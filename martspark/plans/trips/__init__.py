"""Taxi trips: bronze, silver and gold layers, fare reports, table corrections and file layouts."""

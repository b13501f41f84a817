"""Retail chain pipelines: the flat sales export, the data models built from it and their reports."""

"""Pipelines for countries, daily weather and weather at a moving position, built from JSON API responses."""

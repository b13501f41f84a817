"""Warehouse monitoring: source freshness, load health and audit trails."""

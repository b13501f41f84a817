"""Domain-agnostic DataFrame operators.

All operators assume the data may be skewed, with a single key accounting for a large share of the rows.
"""

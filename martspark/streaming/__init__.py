"""Structured Streaming jobs over incoming order files. Each can be stopped and resumed from its checkpoint."""

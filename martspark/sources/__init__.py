"""Data sources and sinks: files, warehouse tables, databases and web services."""

"""Users ingested from an API, their supplementary data files, and their posts."""

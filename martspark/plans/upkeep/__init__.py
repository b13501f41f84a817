"""Generic table maintenance: file ingestion, time travel, restore and compaction."""

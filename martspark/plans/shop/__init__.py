"""Web shop pipelines that deduplicate repeatedly polled orders and aggregate them into daily sales."""

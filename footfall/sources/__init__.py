"""Input sources: Parquet tables, raw text lines, message topics and databases."""

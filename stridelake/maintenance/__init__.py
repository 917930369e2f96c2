"""Incremental table maintenance without full rebuilds: merges, backfills and compaction."""

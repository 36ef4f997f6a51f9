"""Table maintenance: reruns, corrections, late-arriving data, deduplication and compaction."""

"""Compaction of the small files produced by frequent appends."""

from __future__ import annotations

import math
from collections import defaultdict

from stridelake.sources.plain import PlainTable
from stridelake.sources.tables import SnapshotTable, StoredTable

TARGET_FILE_BYTES = 256 * 1024 * 1024


def compact(table: StoredTable, target_file_bytes: int = TARGET_FILE_BYTES) -> bool:
    """Purge superseded rows and compact small files to about the target size; return whether anything changed.

    Files are small if they average under half the target. A partition whose file count would not decrease is
    skipped, so compaction is idempotent. New files become visible to readers only after a row count check, and
    a failure before that leaves the table unchanged. Snapshots and partitioned plain tables, whose writes are
    already balanced, are skipped.
    """
    if isinstance(table, SnapshotTable) or (
        isinstance(table, PlainTable) and table.partition_by
    ):
        return False
    purged = table.purge()
    small_segments = defaultdict(dict)
    for segment in table.version().folders:
        file_count, total_bytes = table.usage(segment)
        if total_bytes < file_count * target_file_bytes / 2:
            partition = (
                segment.partition("/")[2] if table.is_partitioned_by_value else ""
            )
            small_segments[partition][segment] = (file_count, total_bytes)

    rewrite_plan = {}
    for segments in small_segments.values():
        file_count, total_bytes = map(sum, zip(*segments.values()))
        target_file_count = math.ceil(total_bytes / target_file_bytes)
        if target_file_count < file_count:
            rewrite_plan[tuple(segments)] = target_file_count
    if rewrite_plan:
        table.rewrite(rewrite_plan)
    return purged or bool(rewrite_plan)

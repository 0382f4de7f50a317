"""Jobs with side effects: layer loads, snapshots, exports, compaction, saved queries."""

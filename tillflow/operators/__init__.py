"""Reusable DataFrame operators: change-log compaction, writes and checks."""

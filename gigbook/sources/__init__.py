"""Readers and writers: the raw log, the history tables, report files."""

"""Readers and writers: typed tables, landed CSV files, TSV stages, file-system helpers."""

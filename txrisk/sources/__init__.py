"""Readers and writers: input tables, CSV files, lake tables and the audit log."""

"""Readers and writers for tables, text, CSV, binary files and the date-partitioned data lake."""

"""Readers and writers: landed tables, the observation history and reports."""

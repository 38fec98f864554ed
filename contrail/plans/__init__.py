"""End-to-end jobs that read, transform and store: the snapshot history and reports."""

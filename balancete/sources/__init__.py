"""Readers and writers: hand-off CSV, zip archives, mixed-dialect files,
registry files, directory pages and text exports."""

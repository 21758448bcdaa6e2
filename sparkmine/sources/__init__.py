"""Readers and writers for tables, text formats, image files, checkpoints and upsert tables."""

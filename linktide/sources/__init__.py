"""Readers and writers. Writers never overwrite or delete existing data."""

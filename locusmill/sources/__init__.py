"""Readers and writers for the tables and text formats of a study."""

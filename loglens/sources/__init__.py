"""Readers for log tables, folders, topics and dimension files."""

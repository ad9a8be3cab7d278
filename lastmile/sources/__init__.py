"""Readers and writers: log tables, topics, archives, the warehouse."""

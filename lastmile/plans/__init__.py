"""Queries and jobs over a folder of log tables."""

"""Readers and writers: input tables, landed pages and the bar archive."""

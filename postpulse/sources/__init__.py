"""Readers and writers: feed tables, landed JSON lines, lookups, reports and stored tables."""

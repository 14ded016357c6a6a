"""Readers and writers of the feed tables and report outputs."""

"""Readers and writers: raw text lines, the application log, stored tables."""

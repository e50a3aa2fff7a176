"""Readers for stored tables and message-log records."""

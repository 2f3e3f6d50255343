"""Readers for files, tables, databases and topics."""

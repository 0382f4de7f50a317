"""Readers for the order tables, files and message logs."""

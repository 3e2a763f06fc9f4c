"""Readers for input tables, pages, payloads and CSV files, and writers for job output."""

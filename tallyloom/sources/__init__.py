"""Readers for tables, CSV and JSON documents, and storage for job outputs."""

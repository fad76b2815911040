"""Readers for uploaded activity data: CSV files stored as lines, CloudTrail-style JSON
documents, plain CSV / JSON files on storage, and stage tables."""

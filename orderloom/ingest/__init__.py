"""Ingestion steps: discover new files, validate their rows, merge them into the tables and update the ledger."""

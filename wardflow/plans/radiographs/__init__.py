"""Ingest radiographs, attach them to patients and store their classifications."""

"""Audit trail for data loads: audit records, data quality summaries and quarantined rows."""

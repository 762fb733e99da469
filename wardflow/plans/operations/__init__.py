"""Operational monitoring: alerts, the daily report and the overview."""

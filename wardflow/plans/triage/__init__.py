"""Validate walk-in forms, assign urgency levels and register the patients."""

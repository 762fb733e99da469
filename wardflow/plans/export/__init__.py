"""Validate, profile and load the patient and admission exports."""

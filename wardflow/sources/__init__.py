"""Readers for tables, CSV exports, image folders and the inbox."""

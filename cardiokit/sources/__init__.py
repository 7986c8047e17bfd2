"""Readers for stored tables, spreadsheet uploads and model bundles."""

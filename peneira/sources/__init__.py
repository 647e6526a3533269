"""Readers for CSV exports, document collections and the folder of raw tables."""

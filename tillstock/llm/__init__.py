"""Operators for preparing text corpora: filters, scans, near duplicates, tokens and archives."""

"""Relational operators the retail jobs are built from: current-row
selection, upserts, surrogate keys, pointer chains and interval joins."""

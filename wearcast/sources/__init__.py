"""Readers and writers for tables, raw CSV uploads, JSON requests, models and job outputs."""

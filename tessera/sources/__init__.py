"""Readers for raw feature tables and the published tables."""

"""Readers for raw tables and writers for intermediate and published tables."""

"""Scorecard business logic, implemented as DataFrame transformations."""

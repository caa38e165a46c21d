"""Reusable DataFrame operators: staging, latest-per-key, histories, as-of joins and more."""

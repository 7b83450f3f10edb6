"""Serving layer for published offers: search, lookups, pagination and updates."""

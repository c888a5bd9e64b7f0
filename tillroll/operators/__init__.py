"""Reusable DataFrame operators: cleansing, versioning, upserts and the star join."""

"""Reusable DataFrame transformations for the load pipelines."""

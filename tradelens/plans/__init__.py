"""Lazy plans that turn landed tables into the silver and gold layers and their reports."""

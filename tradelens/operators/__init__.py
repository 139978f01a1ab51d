"""Reusable DataFrame operators: lookups, ranking, checks, versioned merges and graphs."""

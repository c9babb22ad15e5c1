"""Reusable DataFrame operators. Each returns a lazy DataFrame."""

"""Reusable DataFrame operators of the declaration analytics."""

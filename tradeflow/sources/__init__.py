"""Readers for declaration lines, monthly text files and dimension tables."""

"""Composed jobs: each function reads tables from a folder and returns a DataFrame."""

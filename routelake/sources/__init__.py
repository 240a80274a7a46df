"""Readers: the project tables, the landing folder and CSV records inside files and archives."""

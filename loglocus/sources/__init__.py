"""Readers for logs, range files, text files and folders of tables."""

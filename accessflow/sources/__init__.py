"""Readers for the stored tables, raw text files and message streams."""

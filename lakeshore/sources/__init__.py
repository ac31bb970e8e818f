"""Readers and writers of the lake's files and catalog tables."""

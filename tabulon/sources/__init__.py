"""Readers, writers, run folders and the keyed sales table."""

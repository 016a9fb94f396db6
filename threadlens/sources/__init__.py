"""Readers and writers: listing captures, landing files, layer tables."""

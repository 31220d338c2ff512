"""Layered jobs that read and replace catalog tables."""

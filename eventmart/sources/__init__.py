"""Declared schemas, readers, curated-data writers and catalog publishing."""

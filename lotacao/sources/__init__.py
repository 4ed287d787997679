"""Readers and writers: landed exports, locale CSV files and catalogue tables."""

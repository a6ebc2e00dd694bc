"""Readers and writers: dump lines, checklist CSVs, station readings, text."""

"""Readers and writers: event logs, XES traces, CSV exports and prediction files."""

"""Readers and writers: table schemas, CSV exports, lake layers, SQL databases and report files."""

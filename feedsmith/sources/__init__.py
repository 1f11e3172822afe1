"""Readers and writers: typed files, raw landed lines and reports."""

"""Reusable DataFrame operators: records, ordered scans, lateness, words, top-k."""

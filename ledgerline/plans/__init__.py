"""Whole jobs: loading, refresh, marts and reports over a landing folder."""

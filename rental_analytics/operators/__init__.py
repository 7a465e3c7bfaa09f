"""Reusable operators over any event table: per-key activity measures and
top-k per group."""

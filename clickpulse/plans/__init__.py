"""Shared logical plans: the normalised event table and session-level plans."""

"""Unload times, filters and profiles that depend only on the scans table."""

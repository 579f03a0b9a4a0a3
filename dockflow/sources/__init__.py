"""Readers for the twelve input tables (folders, databases, document dumps), plus CSV I/O."""

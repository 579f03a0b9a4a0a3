"""The unload-time mart, its variants and its audits."""

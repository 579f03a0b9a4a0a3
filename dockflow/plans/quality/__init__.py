"""Data quality checks for rows that other jobs would drop or misinterpret."""

"""Data quality checks for rows dropped by cleaning, unmatched lookup keys and late events."""

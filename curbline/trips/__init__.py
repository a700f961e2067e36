"""Cleaning, zone enrichment and feature engineering for street-hail trips."""

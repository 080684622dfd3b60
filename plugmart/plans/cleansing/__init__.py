"""Data cleansing for the mart: text normalization, missing value imputation and name matching."""

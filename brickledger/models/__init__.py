"""Models for missing value imputation, building clustering and anomaly scoring."""

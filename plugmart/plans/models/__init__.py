"""Machine learning models: service area clustering, range and eligibility imputation, and forecasting."""

"""Feature encoding, random forests, cross-validation and linear regression."""

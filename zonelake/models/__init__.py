"""Statistical and machine learning models built on the trusted data."""

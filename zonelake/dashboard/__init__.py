"""Dashboard queries over the published tables."""

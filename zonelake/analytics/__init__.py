"""Analyses of the trusted statistics, literature and forum posts."""

"""Exploitation zone: publish the trusted tables in layouts suited to downstream queries."""

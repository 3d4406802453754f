"""Readers for the landed tables, the message log and the state dump."""

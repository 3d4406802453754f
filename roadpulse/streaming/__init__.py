"""Streaming congestion job and its exact batch replay."""

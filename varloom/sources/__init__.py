"""Readers for the input tables and for raw text deliveries."""

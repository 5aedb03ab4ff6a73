"""Analyses of annotated variants, tracks, elements and populations."""

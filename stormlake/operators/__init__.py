"""Lazy DataFrame -> DataFrame operators of the pipeline."""

from stormlake.operators import clean, episodes, ingest, marts, standardize, star

__all__ = ["clean", "episodes", "ingest", "marts", "standardize", "star"]

"""Compositions of sources and operators: the shared lineage and the jobs."""

"""Whole jobs: the warehouse load, its gate, and one entry function per published query."""

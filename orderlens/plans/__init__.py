"""Whole plans: the located totals, the enrichment and its variants, loads and exports."""

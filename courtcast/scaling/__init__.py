"""Joins, running totals and reductions that keep task size bounded, even under heavy key skew."""

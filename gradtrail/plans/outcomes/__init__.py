"""Analyses of college destinations and student outcomes that span the warehouse, import and report."""

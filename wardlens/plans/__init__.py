"""Compositions of operators: cleaning recipes, reports and runnable jobs."""

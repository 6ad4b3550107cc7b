"""Reusable distributed operators: ranks and order statistics, hypothesis tests, histograms, bands."""

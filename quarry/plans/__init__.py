"""Whole jobs: each function reads named tables from a folder and returns a
DataFrame, wiring the operators together the way a job runs them."""

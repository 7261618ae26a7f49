"""Learners and explainers that fit to, and are applied to, DataFrames."""

"""Inputs of the raw layer: landing-area listings, file readers and row validation."""

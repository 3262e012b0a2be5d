"""Stateful streaming transformations and utilities for running them."""

"""Wiring of operators into the model graph and whole-warehouse runs."""

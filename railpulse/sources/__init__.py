"""Readers of raw inputs and of stored warehouse tables, and the writers that store them."""

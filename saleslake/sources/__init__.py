"""Readers of the raw inputs: the sales queue, store exports, database tables, inventory."""

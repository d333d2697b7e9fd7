"""Merging of salesperson records across the tables of the sales database."""

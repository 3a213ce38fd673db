"""Readers for the ledger's inputs: flat line feeds and the two JSON document formats."""

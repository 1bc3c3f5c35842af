"""Readers for the landed tables and the 'current export' selection every report starts from."""

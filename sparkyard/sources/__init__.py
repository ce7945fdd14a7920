"""Readers for raw inputs and writers for delimited output."""

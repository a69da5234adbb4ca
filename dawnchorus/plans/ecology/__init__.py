"""Descriptive tables for ecologists: effort, abundance and communities."""

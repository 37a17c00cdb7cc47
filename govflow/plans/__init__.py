"""Composed jobs: whole intake, drain and harvest runs and reports."""

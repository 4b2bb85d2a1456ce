"""Audits of expected load outcomes, dropped rows and the quality of loaded data."""

"""Applicant features derived from application and credit history data."""

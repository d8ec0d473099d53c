"""Reporting tables for the dashboards."""

"""Ingest shop data into typed tables for the exports."""

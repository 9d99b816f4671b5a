"""Monitoring of past sync runs and the mailing service, based on the call log."""

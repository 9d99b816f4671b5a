"""Jobs for contact change history and customer identity resolution."""

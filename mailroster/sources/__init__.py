"""Access to the shop's source tables and the jobs' output tables."""

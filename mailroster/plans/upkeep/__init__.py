"""Maintenance jobs that reconcile the stored mailing groups with the shop and repair them."""

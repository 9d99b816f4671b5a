"""Models trained on historical shop data for campaign targeting."""

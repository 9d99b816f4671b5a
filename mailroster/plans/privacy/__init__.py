"""Privacy jobs for erasure requests and consent auditing."""

"""End-to-end reports and analytics over the desk tables."""

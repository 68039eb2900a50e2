"""DataFrame operators over admission records."""

"""DataFrame-to-DataFrame operators over the incident domain."""

"""DataFrame-to-DataFrame operators of the lab lakehouse."""

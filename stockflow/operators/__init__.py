"""DataFrame -> DataFrame operators over the store tables."""

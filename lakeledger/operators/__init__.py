"""DataFrame transforms of the silver, curated and analytics layers and of the usage reports."""

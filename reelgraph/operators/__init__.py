"""DataFrame -> DataFrame steps the plans are composed from."""

"""DataFrame -> DataFrame operators over the result panel."""

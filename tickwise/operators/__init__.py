"""DataFrame -> DataFrame operators of the bar analytics."""

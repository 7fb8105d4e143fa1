"""Source table scans and the sinks that store refresh results."""

"""DataFrame -> DataFrame transformations: marts, reports, checks and analytics."""

"""DataFrame -> DataFrame operators of the load, the views, the KPIs and the sampling jobs."""

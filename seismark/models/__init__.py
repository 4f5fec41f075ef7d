"""Statistical models of seismic events. Fitting and scoring run as Spark jobs."""

"""Reports and the catalog of runnable jobs over a folder of raw tables."""

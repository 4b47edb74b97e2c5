"""The analytical views, reports, audits, models, graph, clusters and forecast, as DataFrame functions."""

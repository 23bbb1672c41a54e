"""End-to-end pipelines that combine ingestion, the star schema load and forecasting."""

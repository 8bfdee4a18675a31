"""Multi-step pipelines that pass data between steps through warehouse tables."""

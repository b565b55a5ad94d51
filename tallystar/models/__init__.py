"""Predictive models trained on the tracker's history. Results are deterministic."""

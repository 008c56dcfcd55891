"""Predictive models trained on the run log and the sales history."""

"""Silver to gold: dimension and fact tables for reporting."""

"""Load monitoring metrics computed from the run reports."""

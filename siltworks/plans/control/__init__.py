"""The control tables: the source registry with its watermarks, and the run log."""

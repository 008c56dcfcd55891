"""Source to bronze: extracts, landed files and the bronze file manifest."""

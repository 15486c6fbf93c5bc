"""The four wide reports that reconcile three generations of case records, and their components."""

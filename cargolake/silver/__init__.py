"""Silver layer: applies the approved cleaning rules to bronze and tracks each rule's impact."""

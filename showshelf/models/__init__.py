"""Models fitted on the catalogue, stored in a warehouse and applied to every title."""

"""Report operators: DataFrame-to-DataFrame functions over normalised events."""

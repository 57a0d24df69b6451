"""DataFrame -> DataFrame operators over violations, evidence, plates,
reviews and media."""

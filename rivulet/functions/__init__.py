"""Column-level building blocks: schemas, codecs and time conversions."""

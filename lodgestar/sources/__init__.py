"""Source system readers with explicit schemas, and table storage."""

"""Machine learning models for marketing, staffing, investment and fraud monitoring."""

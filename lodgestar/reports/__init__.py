"""Business reports. Facts are aggregated by key before dimension names and labels are joined."""

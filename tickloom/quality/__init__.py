"""Data quality audits for the feed and the stored layers."""

"""File staging, publishing and storage on any Hadoop-compatible file system."""

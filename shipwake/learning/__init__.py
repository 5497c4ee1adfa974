"""Models learned from the feed with Spark MLlib: ship category, destination and position one hour ahead."""

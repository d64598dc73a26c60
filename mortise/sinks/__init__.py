"""Output sinks: previews, persisted tables and scratch storage on the shared file system."""

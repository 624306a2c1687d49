"""DataFrame -> DataFrame operators over snapshots and entity tables."""

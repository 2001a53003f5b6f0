"""Table readers, the failure-queue source and sink, and the snapshot store."""

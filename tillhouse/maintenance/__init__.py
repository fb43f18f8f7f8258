"""Table maintenance: small-file compaction and personal data erasure."""

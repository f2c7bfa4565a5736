"""Writers: lake partitions per run, staged CSV batches, and ledger commits."""

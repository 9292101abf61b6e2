"""DataFrame to DataFrame transforms; each works on a batch table and, where noted, a stream."""

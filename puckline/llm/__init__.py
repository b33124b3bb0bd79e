"""Training-corpus operators: tokens, quality, near and exact repeats, shards, secrets, archives."""

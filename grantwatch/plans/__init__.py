"""DataFrame transformations for each audit stage: snapshots, changes, events, policy and reports."""

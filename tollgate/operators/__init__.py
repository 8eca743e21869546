"""DataFrame-to-DataFrame operators: parsing, rules, routing, snapshots."""

"""tollgate: a Spark engine that validates JSON listing feeds.

It splits landed poll responses into messages, parses each message strictly,
checks the records against completeness and validity rules, and appends every
message to either the valid table or the failure table with its reasons, in
batch or with Structured Streaming. Reports over the feed and the tables are
plain DataFrame queries.
"""

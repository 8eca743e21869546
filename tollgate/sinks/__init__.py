"""Writers: the valid and failure tables, and the message sink."""

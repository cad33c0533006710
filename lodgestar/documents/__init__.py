"""Mirror relational tables as JSON documents and ingest point-of-sale JSON exports."""

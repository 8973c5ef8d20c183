"""DataFrame operators of the feed stage, the ingest stage, the store and the reports."""

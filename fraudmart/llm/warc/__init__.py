"""WARC storage for web pages, with an index for random access to individual records."""

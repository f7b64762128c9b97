"""Log readers and writers, and schema conformance."""

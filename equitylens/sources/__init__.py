"""Input schemas, readers, conforming of coded vendor columns, and sinks."""

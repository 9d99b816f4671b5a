"""Jobs that expose the export's intermediate results, for tracing how a receiver was derived."""

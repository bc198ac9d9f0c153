"""DataFrame-to-DataFrame building blocks: release selection, dimensions,
decoding, filters, aggregates, rankings, audits and indicators."""

"""DataFrame operators of the booking load: cleaning, validation, enrichment,
quality profiling, reports and analyses."""

"""DataFrame operators: event timing, exact quantiles, sections, summaries."""

"""DataFrame-in, DataFrame-out operators over labelled transaction tables."""

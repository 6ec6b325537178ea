"""DataFrame-to-DataFrame operators of the marketplace reports."""

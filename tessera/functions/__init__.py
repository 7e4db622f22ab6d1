"""Column-level standardisers and extractors (``Column -> Column``)."""

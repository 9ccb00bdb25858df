"""DataFrame transformations for the event pipeline, and the skew-safe primitives they share."""

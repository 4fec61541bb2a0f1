"""DataFrame-in / DataFrame-out operators over the register tables."""

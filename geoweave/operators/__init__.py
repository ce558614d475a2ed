"""DataFrame operators: dictionary preparation, resolvers, sized broadcasts, top-k and frequent values."""

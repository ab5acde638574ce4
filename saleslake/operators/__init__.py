"""DataFrame-in, DataFrame-out reports and transformations over sales events."""

"""DataFrame-in, DataFrame-out building blocks: log analytics, warehouse modelling,
integrity checks, reports, time-entry analytics, sketches, graphs and models."""

"""DataFrame operators: projections, typed snapshot tables, keyed reductions and graphs."""

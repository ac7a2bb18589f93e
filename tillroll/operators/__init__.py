"""DataFrame operators: pricing, reports, baskets, analytics and checks."""
